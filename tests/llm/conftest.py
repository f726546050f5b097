"""Edge-case and empty document fixtures shared by the corpus operator tests."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_docs(shuffling_spark):
    return made_up.with_conflicting_columns(
        made_up.make_documents_df(shuffling_spark, made_up.make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.make_documents_df(spark, [])
