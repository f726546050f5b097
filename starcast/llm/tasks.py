"""Arrow UDF helpers for applying Python functions to whole texts with bounded memory."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from starcast.functions.columns import ColumnOrName
from starcast.llm.expressions import null_to_empty

BATCH_BYTES = 32 << 20


def split_by_bytes(texts: pa.StringArray, n_bytes: int) -> list[pa.StringArray]:
    """Split the array into consecutive batches of about ``n_bytes`` each, keeping every text intact."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    return [
        texts[start:end]
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        )
    ]


def map_batches(
    text: ColumnOrName,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to a text column in batches of up to about ``BATCH_BYTES``, producing one value per text.

    Texts are never split. Nulls are passed as empty strings, and invalid UTF-8 as replacement characters.
    """

    @arrow_udf(from_arrow_type(return_type))
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            func(batch.cast(pa.string()))
            for batch in split_by_bytes(texts, BATCH_BYTES)
        ]
        # Python workers are reused across tasks, so Arrow would otherwise hold this memory until the worker exits.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results) if results[1:] else results[0]

    return apply_in_batches(make_valid_utf8(null_to_empty(text)))


def map_texts(
    text: ColumnOrName, func: Callable[[str], object], return_type: pa.DataType
) -> Column:
    """Apply a scalar function to each text using ``map_batches``."""
    return map_batches(
        text,
        lambda texts: pa.array([func(value.as_py()) for value in texts], return_type),
        return_type,
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)
