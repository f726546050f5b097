"""Collect metrics on a table while it is written, avoiding a second scan."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starcast.sources.scratch import materialize

Stored = TypeVar("Stored")


def store_and_observe(
    table: DataFrame,
    figures: Sequence[Column | str],
    store: Callable[[DataFrame], Stored] = materialize,
) -> tuple[Stored, list]:
    """Return the result of ``store`` and the values of ``figures``, aggregates given as Columns or SQL expressions.

    ``store`` must write the table unchanged, in a single action. The metrics are then collected in the write tasks,
    whose updates Spark applies once per partition. Upstream of a shuffle, they would be double-counted when a lost
    executor's output is recomputed.
    """
    observation = Observation()
    aggregates = {
        f"figure_{i}": F.expr(expr) if isinstance(expr, str) else expr
        for i, expr in enumerate(figures)
    }
    result = store(
        table.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    metrics = observation.get
    return result, [metrics[name] for name in aggregates]
