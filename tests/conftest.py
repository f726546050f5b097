"""Shared fixtures for Spark sessions, data directories and job runs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starcast.session import build_session
from tests import made_up
from tests.helpers import get_sample_data_dir, write_data_dir
from tests.runs import DATASETS, Run


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry a failed task once, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the time zone, so test in one with a fractional-hour UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests that count scans need the metrics of every stage of a job.
            "spark.ui.retainedJobs": "100000",
            "spark.ui.retainedStages": "100000",
            # The test tables are tiny, so these settings only reduce per-query overhead.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate tables too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def flat_data(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("flat"), **made_up.make_constant_dataset()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def finished_runs(request, tmp_path_factory):
    futures = dict.fromkeys(
        item.callspec.params["run"]
        for item in request.session.items
        if "run" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        for job, dataset in futures:
            session, data_dir = map(request.getfixturevalue, DATASETS[dataset])
            futures[job, dataset] = pool.submit(
                Run.of, job, session, data_dir, str(tmp_path_factory.mktemp("run"))
            )
    return futures


@pytest.fixture
def run(request, finished_runs):
    """Return the job run selected by ``parametrize_jobs``."""
    return finished_runs[request.param].result()
