"""Pack tokenized documents into as few fixed-length training sequences as possible, without splitting short ones.

Only documents longer than a sequence are split into multiple chunks. Chunks are hash-partitioned into pools of bounded
size, so every pool follows the corpus's length distribution regardless of sources or duplicates, and a task bin-packs
each pool with ``bin_search``. Partitioning the problem wastes less than one sequence per pool of several thousand.
The packing task sees only lengths. Token ids are never shuffled: each task writes its chunks to a bucketed table as a
few contiguous row ranges, and the placements are joined back on the range id (the ``chunk`` column).
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from starcast.llm.bin_search import best_fit_decreasing, improve_by_swaps
from starcast.llm.rows import hint_shuffle_hash_if_small
from starcast.llm.tokens import ID_BYTES, token_ids
from starcast.operators.joins import get_shuffle_partitions
from starcast.sources.buckets import (
    BucketSpec,
    read_bucketed_table,
    write_bucketed_table,
)
from starcast.sources.scratch import materialize, new_scratch_path

SEQUENCE_LENGTH = 4096
CHUNKS_PER_POOL = 16_384

_SEQUENCES_PER_POOL = 2**32
_CHUNKS_PER_RANGE = 2**16
_MAX_BUCKETS = 100_000
_PLACEMENT_SCHEMA = "number bigint, sequence_id bigint, offset bigint"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``piece`` is the chunk index. A null or empty text yields one
    chunk containing only ``end_id``, and a long text yields full chunks followed by any remainder. Duplicate rows and
    rows with a null id are processed like any other row. Other columns are ignored.
    """
    ids = concat(
        token_ids("text", tokenizer_path), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    byte_offsets = F.sequence(lit(0), F.length("ids") - 1, lit(capacity * ID_BYTES))
    chunks = transform(
        byte_offsets, lambda offset: substring("ids", offset + 1, capacity * ID_BYTES)
    )
    exploded = docs.select("doc_id", ids.alias("ids")).select(
        "doc_id", posexplode(chunks).alias("piece", "ids")
    )
    start = col("piece").cast("bigint") * capacity
    length = (F.length("ids") / ID_BYTES).cast("bigint")
    return exploded.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("order", "ascending"), ("number", "ascending")])
    lengths = pool["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    sequences = improve_by_swaps(best_fit_decreasing(lengths, capacity), capacity)
    for sequence_id, sequence in enumerate(
        sequences, start=pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
    ):
        offset = 0
        for length in sequence:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    return pa.table(
        {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign each row from ``chunk_documents`` a ``sequence_id`` and an ``offset`` in that sequence, with no gaps.

    Only ``doc_id``, ``piece`` and ``length`` are required. All columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Equal-length chunks are ordered by a hash of ``doc_id`` and ``piece``, so task
    retries are deterministic. Duplicate rows each get their own placement, and empty input yields empty output.
    """
    spark = chunks.sparkSession
    range_id = expr(f"number div {_CHUNKS_PER_RANGE} AS chunk")
    # Each task assigns consecutive row ids starting at a multiple of the range size. Writing them out keeps them stable.
    row_id = monotonically_increasing_id().alias("number")
    sort_key = xxhash64("doc_id", "piece").alias("order")
    indexed = chunks.select(
        row_id, sort_key, "length", struct("*").alias("row")
    ).select("*", range_id)
    path = new_scratch_path(spark)
    bucket_spec = BucketSpec("chunk", min(get_shuffle_partitions(spark), _MAX_BUCKETS))
    write_bucketed_table(indexed, path, bucket_spec, shuffle=False)
    bucketed = read_bucketed_table(spark, path, indexed.schema, bucket_spec)

    n_chunks = bucketed.count()
    pool_id = pmod(
        xxhash64("order", "number"), max(1, math.ceil(n_chunks / pool_pieces))
    ).alias("pool")
    pools = bucketed.select("number", "order", "length", pool_id).groupBy("pool")
    placements = materialize(
        pools.applyInArrow(lambda pool: _pack_pool(pool, capacity), _PLACEMENT_SCHEMA)
    )
    placements_by_range = placements.groupBy(range_id).agg(
        sort_array(collect_list(struct(*placements.columns))).alias("places")
    )
    joined = bucketed.join(
        hint_shuffle_hash_if_small(placements_by_range, n_chunks), "chunk"
    )
    placement = expr(f"places[int(number % {_CHUNKS_PER_RANGE})]")
    packed_row = (
        col("row")
        .withField("sequence_id", placement["sequence_id"])
        .withField("offset", placement["offset"])
    )
    return joined.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``sequence_id, ids, doc_ids, offsets``.

    ``offsets`` holds each chunk's start position, for building attention masks. A sequence has no more chunks than
    tokens, which bounds the size of the ``collect_list``.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    ).alias("ids")
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks)
    return grouped.select(
        "sequence_id",
        ids,
        expr("parts.doc_id AS doc_ids"),
        expr("parts.offset AS offsets"),
    )
