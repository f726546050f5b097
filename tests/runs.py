"""Job runs shared across tests.

On small tables a single job leaves most cores idle, so all runs required by the selected tests are executed
concurrently, once, on first use.
"""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from starcast.sources.editions import Edition, get_latest_edition
from tests.helpers import get_physical_plan

# Session and data fixture names for each dataset. The "odd" (edge case) dataset always uses shuffle joins.
DATASETS = {
    "small": ("spark", "small_data"),
    "medium": ("spark", "medium_data"),
    "odd": ("shuffling_spark", "odd_data"),
    "flat": ("spark", "flat_data"),
    "empty": ("spark", "empty_data"),
}


@dataclass(frozen=True)
class Run:
    """A completed job run with its result ``rows``, final physical ``plan``, and input and output paths."""

    job: Callable[..., DataFrame]
    spark: SparkSession
    data_dir: str
    output: str
    rows: pa.Table
    plan: str

    @classmethod
    def of(
        cls,
        job: Callable[..., DataFrame],
        spark: SparkSession,
        data_dir: str,
        output: str,
    ) -> "Run":
        job_kwargs = (
            {"output": output} if "output" in inspect.signature(job).parameters else {}
        )
        result_df = job(spark, data_dir, **job_kwargs)
        return cls(
            job,
            spark,
            data_dir,
            output,
            result_df.toArrow(),
            get_physical_plan(result_df),
        )

    @property
    def edition(self) -> Edition:
        return get_latest_edition(self.spark, self.output)


def parametrize_jobs(
    *jobs: Callable[..., DataFrame], on: Sequence[str] = ("small", "odd")
):
    """Parametrize the ``run`` fixture over every combination of job and dataset."""
    cases = [
        pytest.param((job, dataset), id=f"{job.__name__}-{dataset}")
        for dataset in on
        for job in jobs
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)
