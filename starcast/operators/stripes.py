"""Alternating fits on a large sparse matrix, without shuffling its cells or their sums between iterations.

The matrix is stored twice, partitioned into blocks by user and by movie; ``stripe`` columns hold block IDs. A block
contains all cells for its levels (distinct user or movie IDs), so their sums are computed and consumed in one task.
Each iteration shuffles only the fitted values, to the blocks that reference them. That cost grows with the number of
blocks, so blocks are large and are stored as compressed chunks that are decoded one at a time.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from starcast.functions.columns import row_hash
from starcast.operators.joins import HotKeys, salted_hash
from starcast.operators.tiles import TILE_CELLS
from starcast.sources.scratch import materialize

# Pickle the per-block functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each cell uses five to ten bytes of task memory; the task also holds the values and sums for the block's levels.
CELLS_PER_BLOCK = 25_000_000

# Fewer cells than this do not justify the overhead of a separate task.
_MIN_CELLS_PER_CORE = 50_000
_ROWS_PER_BATCH = 1_000_000
_LEVELS_PER_BATCH = 65_536
_CHUNKS_PER_BATCH = 32

TermsFn = Callable[[dict[str, np.ndarray]], Iterable[np.ndarray]]
FinalizeFn = Callable[[np.ndarray], Iterable[np.ndarray]]


def _encode(table: pa.Table, key: str) -> bytes:
    encodings = {
        field.name: "DELTA_BINARY_PACKED"
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    encodings |= {
        field.name: "BYTE_STREAM_SPLIT"
        for field in table.schema
        if pa.types.is_floating(field.type)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table.sort_by(key),
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings,
    )
    return sink.getvalue().to_pybytes()


def decode(
    chunks: pa.Table, key: str, columns: Sequence[str] | None = None
) -> Iterator[pa.Table]:
    for chunk_key, chunk in zip(chunks["key"].to_pylist(), chunks["chunk"]):
        if chunk_key == key:
            yield pq.ParquetFile(pa.BufferReader(chunk.as_buffer())).read(
                columns, use_threads=False
            )


def find_runs(sorted_values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Run-length encode a sorted column, returning its distinct values and the run offsets."""
    encoded = pc.run_end_encode(sorted_values.combine_chunks())
    return encoded.values, np.r_[0, encoded.run_ends.to_numpy()]


def pack_batches(
    batches: Iterator[pa.RecordBatch], partition_cols: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """For each key, split rows by ``partition_cols[key]`` into chunks sorted by that key: ``stripe, key, chunk``."""
    for first_batch in batches:
        table = pa.Table.from_batches(
            [first_batch, *islice(batches, _ROWS_PER_BATCH // max(len(first_batch), 1))]
        )
        for key, partition_col in partition_cols.items():
            sorted_table = table.sort_by(partition_col)
            block_ids, offsets = find_runs(sorted_table[partition_col])
            for block_id, start, end in zip(block_ids, offsets, offsets[1:]):
                chunk = _encode(
                    sorted_table[start:end].drop_columns(partition_col), key
                )
                yield pa.record_batch(
                    {"stripe": pa.repeat(block_id, 1), "key": [key], "chunk": [chunk]}
                )


def pack_rows(df: DataFrame, partition_cols: Mapping[str, str]) -> DataFrame:
    return df.mapInArrow(
        lambda batches: pack_batches(batches, partition_cols),
        "stripe int, key string, chunk binary",
    )


def _build_lookup(
    chunks: pa.Table, key: str, names: Sequence[str]
) -> Callable[[pa.Table], dict[str, np.ndarray]]:
    """Build a function that looks up each cell's values in ``chunks`` by ``key``, returning NaN for unmatched keys."""
    ids = [chunk[key].combine_chunks() for chunk in decode(chunks, key, [key])]
    if not ids:
        return lambda cells: dict.fromkeys(names, np.full(len(cells), np.nan))
    index = _to_pandas_index(pa.chunked_array(ids))
    values = {
        name: np.hstack(
            [*(chunk[name] for chunk in decode(chunks, key, [name])), np.nan]
        )
        for name in names
    }

    def lookup_values(cells: pa.Table) -> dict[str, np.ndarray]:
        indices = index.get_indexer(_to_pandas_index(cells[key]))
        return {name: column[indices] for name, column in values.items()}

    return lookup_values


def _to_pandas_index(ids: pa.Array | pa.ChunkedArray) -> pd.Index:
    return pd.Index(pd.arrays.ArrowExtensionArray(ids))


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _distinct_levels(block: pa.Table, key: str) -> pa.Array:
    level_arrays = []
    for cells in decode(block, key, [key]):
        level_arrays.append(find_runs(cells[key])[0])
        if len(level_arrays) > _CHUNKS_PER_BATCH:
            level_arrays = [pc.unique(pa.chunked_array(level_arrays))]
    return pc.unique(pa.chunked_array(level_arrays))


def _fit_block(
    block: pa.Table,
    lookup_fn: Callable,
    key: str,
    other_key: str,
    n_blocks: int,
    terms_fn: TermsFn,
    finalize_fn: FinalizeFn,
) -> Iterator[list]:
    """Yield column batches: levels, their destination blocks on the other axis, hot-key partial sums, fitted values."""
    levels = _distinct_levels(block, key)
    index = _to_pandas_index(levels)
    sums = None
    is_hot = np.zeros(len(levels), bool)
    routing_bitmap = np.zeros((len(levels), n_blocks // 8 + 1), np.uint8)
    for cells in decode(block, key):
        ids, offsets = find_runs(cells[key])
        indices, run_starts = index.get_indexer(_to_pandas_index(ids)), offsets[:-1]
        columns = {
            name: cells[name].to_numpy() for name in cells.column_names
        } | lookup_fn(cells)
        chunk_sums = np.column_stack(
            [
                np.add.reduceat(term, run_starts, dtype=float)
                for term in terms_fn(columns)
            ]
        )
        sums = np.zeros((len(levels), chunk_sums.shape[1])) if sums is None else sums
        sums[indices] += chunk_sums
        is_hot[indices], other_block_ids = (
            columns[f"_hot_{key}"][run_starts],
            columns[f"_stripe_{other_key}"],
        )
        byte_offsets = (
            np.repeat(indices, np.diff(offsets)) * routing_bitmap.shape[1]
            + other_block_ids // 8
        )
        np.bitwise_or.at(
            routing_bitmap.ravel(),
            byte_offsets,
            (128 >> other_block_ids % 8).astype(np.uint8),
        )
    for start in range(0, len(levels), _LEVELS_PER_BATCH):
        batch = slice(start, start + _LEVELS_PER_BATCH)
        routing_mask = np.unpackbits(routing_bitmap[batch], axis=1)
        block_ids = _to_list_array(
            np.count_nonzero(routing_mask, axis=1),
            routing_mask.nonzero()[1].astype(np.int32),
        )
        partial_sums = _to_list_array(
            is_hot[batch] * sums.shape[1], sums[batch][is_hot[batch]].ravel()
        )
        yield [levels[batch], block_ids, partial_sums, *finalize_fn(sums[batch].T)]


def effective_parallelism(cells: DataFrame, n_cells: int) -> float:
    return max(
        min(
            cells.sparkSession.sparkContext.defaultParallelism,
            n_cells / _MIN_CELLS_PER_CORE,
        ),
        1,
    )


def _pair_totals(tile: pa.Table, axes: list[str], value_col: str) -> pa.Table:
    grouped_chunks = (
        chunk.group_by(axes, use_threads=False) for chunk in decode(tile, axes[0])
    )
    partials = pa.concat_tables(
        grouped.aggregate([([], "count_all"), (value_col, "sum")])
        for grouped in grouped_chunks
    )
    totals = partials.group_by(axes, use_threads=False).aggregate(
        [("count_all", "sum"), (f"{value_col}_sum", "sum")]
    )
    return totals.select(
        [*axes, "count_all_sum", f"{value_col}_sum_sum"]
    ).rename_columns([*axes, "n", "total"])


def aggregate_cells(
    df: DataFrame, n_rows: int, value_col: str, lookup_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate ``value_col`` by two axes into ``axes, n, total``, and join the double columns of each axis's lookup.

    Lookup values are NaN for unmatched levels. A group-by and two joins would shuffle the rows three times. Instead,
    they are shuffled once into a square grid of tiles, and lookup rows are replicated across their grid row or column.
    """
    axes = list(lookup_dfs)
    names = {
        axis: lookup_df.drop(axis).columns for axis, lookup_df in lookup_dfs.items()
    }
    grid_size = math.ceil(
        math.sqrt(max(n_rows / TILE_CELLS, effective_parallelism(df, n_rows)))
    )
    strides = dict(zip(axes, (grid_size, 1), strict=True))
    packed_lookups = []
    buckets = {
        axis: pmod(xxhash64(lit(axis), col(axis).cast("string")), grid_size).cast("int")
        for axis in axes
    }
    for axis, other_axis in axes, axes[::-1]:
        tile_ids = array(
            *(
                buckets[axis] * strides[axis] + bucket * strides[other_axis]
                for bucket in range(grid_size)
            )
        )
        packed_lookups.append(
            pack_rows(
                lookup_dfs[axis]
                .dropna(subset=axis)
                .withColumn("_tile", explode(tile_ids)),
                {axis: "_tile"},
            )
        )
    tiled_df = df.select(
        *axes,
        value_col,
        sum(buckets[axis] * strides[axis] for axis in axes).alias("_tile"),
    )

    def aggregate_tile(tile: pa.Table, lookup_chunks: pa.Table) -> pa.Table:
        cells = _pair_totals(tile, axes, value_col)
        for axis in axes:
            for name, column in _build_lookup(lookup_chunks, axis, names[axis])(
                cells
            ).items():
                cells = cells.append_column(name, pa.array(column))
        return cells

    grouped_rows, grouped_lookups = (
        chunks.repartitionById(grid_size**2, "stripe").groupBy("stripe")
        for chunks in (
            pack_rows(tiled_df, {axes[0]: "_tile"}),
            packed_lookups[0].union(packed_lookups[1]),
        )
    )
    double_cols = ["total", *names[axes[0]], *names[axes[1]]]
    schema = ", ".join(
        [
            *map(" ".join, df.select(axes).dtypes),
            "n bigint",
            *(f"{name} double" for name in double_cols),
        ]
    )
    return grouped_rows.cogroup(grouped_lookups).applyInArrow(aggregate_tile, schema)


class BlockedMatrix(AbstractContextManager):
    """A matrix of about ``n_cells`` cells, partitioned into blocks on both ``axes`` and cached until the context exits.

    Hot keys are salted across all blocks of their axis. Blocks on a lost executor are recomputed from ``cells``.
    Per-level DataFrames hold double columns plus ``stripes``, the blocks on the other axis that need those values.
    """

    def __init__(
        self,
        cells: DataFrame,
        n_cells: int,
        axes: Sequence[str],
        hot_keys: HotKeys | None = None,
        stripe_cells: int = CELLS_PER_BLOCK,
    ):
        self._axes = list(axes)
        self._hot_keys = hot_keys or HotKeys(cells, *axes)
        self._schema = cells.schema
        blocks_per_axis = math.ceil(
            max(
                n_cells / stripe_cells, math.sqrt(effective_parallelism(cells, n_cells))
            )
        )
        self._n_stripes = len(axes) * blocks_per_axis
        routing_cols = {}
        for axis_index, axis in enumerate(axes):
            block_id = pmod(
                salted_hash(cells, axis, self._hot_keys), blocks_per_axis
            ).cast("int")
            routing_cols[f"_stripe_{axis}"] = block_id + axis_index * blocks_per_axis
            routing_cols[f"_hot_{axis}"] = row_hash(axis).isin(
                self._hot_keys.hashes(axis)
            )
        chunks = pack_rows(
            cells.withColumns(routing_cols), {axis: f"_stripe_{axis}" for axis in axes}
        )
        self._chunks = self._dealt(chunks).sortWithinPartitions("stripe").persist()
        # Populate the cache now: Spark only reuses a cached DataFrame's partitioning once it is materialized.
        self._chunks.count()

    def _dealt(self, chunks: DataFrame) -> DataFrame:
        return chunks.repartitionById(self._n_stripes, "stripe")

    def fit(
        self,
        key: str,
        other_levels: DataFrame | None,
        terms_fn: TermsFn,
        finalize_fn: FinalizeFn,
        names: Sequence[str],
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Sum per-cell terms by ``key`` and materialize the values fitted from those sums: ``key, stripes, names``.

        ``terms_fn`` receives the columns of a chunk of cells joined to ``other_levels``, the other axis's values (NaN
        for unmatched levels). ``finalize_fn`` receives one row of sums per term and returns one array per name.
        """
        (other_key,) = set(self._axes) - {key}
        lookup_cols = (
            []
            if other_levels is None
            else other_levels.drop(other_key, "stripes").columns
        )
        columns = [key, "stripes", "_sums", *names]
        n_blocks = self._n_stripes

        def fit_partition(block: pa.Table, lookup_chunks: pa.Table) -> pa.Table:
            batches = _fit_block(
                block,
                _build_lookup(lookup_chunks, other_key, lookup_cols),
                key,
                other_key,
                n_blocks,
                terms_fn,
                finalize_fn,
            )
            return pa.concat_tables(pa.table(batch, columns) for batch in batches)

        def fit_hot_key(partials: pa.Table) -> pa.Table:
            block_ids = pc.unique(pc.list_flatten(partials["stripes"]))
            sums = np.sum(partials["_sums"].to_pylist(), axis=0)
            return pa.table(
                [
                    partials[key][:1],
                    _to_list_array([len(block_ids)], block_ids),
                    [sums],
                    *finalize_fn(sums[:, None]),
                ],
                columns,
            )

        dtypes = [
            self._schema[key].dataType.simpleString(),
            "array<int>",
            "array<double>",
            *["double"] * len(names),
        ]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(columns, dtypes))
        grouped_cells = self._chunks.where(col("key") == key).groupBy("stripe")
        if other_levels is None:
            levels = materialize_fn(
                grouped_cells.applyInArrow(
                    lambda block: fit_partition(block, block[:0]), schema
                )
            )
        else:
            routed_df = other_levels.where(col(other_key).isNotNull()).withColumn(
                "stripes", explode("stripes")
            )
            grouped_lookups = self._dealt(
                pack_rows(routed_df, {other_key: "stripes"})
            ).groupBy("stripe")
            levels = materialize_fn(
                grouped_cells.cogroup(grouped_lookups).applyInArrow(
                    fit_partition, schema
                )
            )
        if self._hot_keys.hashes(key):
            hot_levels = (
                levels.where("size(_sums) > 0")
                .groupBy(key)
                .applyInArrow(fit_hot_key, schema)
            )
            levels = levels.where("size(_sums) = 0").union(hot_levels)
        return levels.drop("_sums")

    def levels(self, key: str) -> DataFrame:
        """Return the distinct values of an axis: ``key, stripes``."""
        return self.fit(
            key, None, lambda cells: [np.ones(len(cells[key]))], lambda _: [], []
        )

    def __exit__(self, *exc_info) -> None:
        self._chunks.unpersist()
