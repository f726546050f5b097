"""Near-duplicate detection with SimHash fingerprints, joined on the anchor points of a covering code.

Anchors are the codewords of a code with covering radius 1, so every fingerprint has a *home* anchor at most one bit
away. Any fingerprint within d bits of it is within 1 + d bits of that anchor. Replicating each fingerprint to every
anchor within 1 + d bits, and comparing it with that anchor's home fingerprints, therefore finds every similar pair
exactly once (Afrati et al., "Fuzzy joins using MapReduce", ICDE 2012).

Fingerprints are deduplicated before the join, so any number of exact duplicates counts as a single point.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    min_by,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starcast.functions.columns import ColumnOrName, sum_columns, row_hash
from starcast.llm.components import connected_components
from starcast.llm.rows import hint_shuffle_hash_if_small
from starcast.llm.tasks import map_texts
from starcast.operators.joins import HotKeys, lookup, get_shuffle_partitions
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_df

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

# An anchor with more home fingerprints than this is salted into sub-buckets of about this size.
HOT_BUCKET_THRESHOLD = 1_024

_SHINGLES_PER_BATCH = 60_000


def _compute_simhash(text: str, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognise ASCII letters and whitespace.
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    Repeated shingles count each time, and only ASCII letters are lowercased. A text shorter than one shingle is treated
    as a single shingle, and a text with no words hashes to 0.
    """
    return map_texts(
        text, partial(_compute_simhash, shingle_words=shingle_words), pa.int64()
    )


@dataclass(frozen=True)
class CoveringCode:
    """The 64-bit words that XOR-fold to a codeword of the Hamming code with ``parity_bits`` parity bits.

    Flipping one bit of a word flips one bit of its folded value, so the code inherits covering radius 1. Anchors with
    the same folded value share a shuffle key. Five parity bits give 2^26 keys and a replication factor of 156 at
    distance 2; six give 2^57 keys and a factor of 651, which only pays off far beyond 10^10 distinct fingerprints.
    """

    parity_bits: int = 5
    radius = 1

    @property
    def length(self) -> int:
        """The number of bits in a folded value."""
        return 2**self.parity_bits - 1

    def fold(self, word: Column) -> Column:
        """Split a word into chunks of ``length`` bits and XOR them together."""
        chunks = (
            shiftrightunsigned(word, start) for start in range(0, 64, self.length)
        )
        return reduce(lambda a, b: a.bitwiseXOR(b), chunks).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, folded: Column) -> Column:
        """Return the XOR of the 1-based positions of the set bits, which is 0 if and only if the value is an anchor."""

        def parity(bit: int) -> Column:
            mask = sum(
                1 << position
                for position in range(self.length)
                if (position + 1) >> bit & 1
            )
            return bit_count(folded.bitwiseAND(mask)) % 2 * (1 << bit)

        return sum_columns(map(parity, range(self.parity_bits)))

    def steps(self, spark: SparkSession, radius: int) -> DataFrame:
        """Return ``syndrome, flips``: every mask of up to ``radius`` bits that corrects that syndrome to an anchor."""
        flip_sets = (
            bits
            for size in range(radius + 1)
            for bits in combinations(range(1, self.length + 1), size)
        )
        rows = (
            (reduce(xor, bits, 0), sum(1 << (position - 1) for position in bits))
            for bits in flip_sets
        )
        return create_local_df(spark, rows, "syndrome int, flips bigint")

    def anchors_within(self, points_df: DataFrame, radius: int) -> DataFrame:
        """Return ``anchor, fingerprint`` for every anchor within ``radius`` bits of each ``fingerprint``.

        The size of the broadcast table is bounded by the code, not by the data.
        """
        folded_df = points_df.select(
            "fingerprint", self.fold(col("fingerprint")).alias("fold")
        )
        flips_df = broadcast(self.steps(points_df.sparkSession, radius))
        joined_df = folded_df.withColumn("syndrome", self.syndrome(col("fold"))).join(
            flips_df, "syndrome"
        )
        return joined_df.select(
            col("fold").bitwiseXOR(col("flips")).alias("anchor"), "fingerprint"
        )


def find_similar_pairs(
    points_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    code: CoveringCode = CoveringCode(),
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return every pair ``a < b`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    To limit skew, anchors with more than ``crowd`` home fingerprints are salted: their home fingerprints are hashed
    into sub-buckets, and the probe side is replicated to each sub-bucket.
    """
    home_df = code.anchors_within(points_df, code.radius).toDF("anchor", "a")
    probe_df = code.anchors_within(points_df, code.radius + max_distance).toDF(
        "anchor", "b"
    )
    salt_counts_df = home_df.groupBy("anchor").agg(
        ceil(count("*") / crowd).alias("n_parts")
    )
    (hot_df, (n_hot,)), join_keys = store_and_observe(
        salt_counts_df.filter("n_parts > 1"), ["count(*)"]
    ), ["anchor"]
    if n_hot:
        home_df, probe_df = (
            lookup(df, hot_df, "anchor").fillna(1, "n_parts")
            for df in (home_df, probe_df)
        )
        home_df = home_df.withColumn("part", pmod(xxhash64("a"), "n_parts"))
        probe_df, join_keys = probe_df.withColumn(
            "part", expr("explode(sequence(0, n_parts - 1))")
        ), ["anchor", "part"]
    is_match = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )
    return (
        probe_df.join(hint_shuffle_hash_if_small(home_df, points_df.count()), join_keys)
        .filter(is_match)
        .select("a", "b")
    )


def _document_key() -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same id."""
    return struct("doc_id", row_hash("text").alias("digest")).alias("key")


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs_df.select(
            _document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )


def _find_representatives(
    fingerprints_df: DataFrame, max_distance: int, code: CoveringCode
) -> tuple[DataFrame, DataFrame]:
    """Return ``fingerprint, component`` per distinct fingerprint, and ``component, key`` per representative document.

    A component's representative is the document with the smallest key, with null ids sorted last.
    """
    sort_key = struct(isnull("key.doc_id"), "key")
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    repartitioned_df = points_df.select("fingerprint").repartition(
        get_shuffle_partitions(points_df.sparkSession), "fingerprint"
    )
    components_df = connected_components(
        find_similar_pairs(repartitioned_df, max_distance, code)
    ).toDF("fingerprint", "component")
    joined_df = lookup(
        points_df,
        components_df,
        "fingerprint",
        hot_keys=HotKeys(points_df, unique=["fingerprint"]),
        null_safe=False,
    )
    members_df = materialize(
        joined_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first")["key"].alias("key")
    )
    return members_df.drop("first"), materialize(representatives_df)


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    code: CoveringCode = CoveringCode(),
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, labelling each connected component with its smallest id.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are hashed in full, and a
    bit set in exactly half of the shingles is 0. Duplicate rows each produce an output row. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Empty input yields an empty DataFrame. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    members_df, representatives_df = _find_representatives(
        fingerprints_df, max_distance, code
    )
    component_ids_df = representatives_df.select(
        "component", col("key.doc_id").alias("component_id")
    )
    groups_df = materialize(
        lookup(members_df, component_ids_df, "component", null_safe=False).drop(
            "component"
        )
    )
    return lookup(
        fingerprints_df.select("key.doc_id", "fingerprint"),
        groups_df,
        "fingerprint",
        null_safe=False,
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    code: CoveringCode = CoveringCode(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in ``near_duplicate_groups``: one with the smallest id.

    Ties are broken by hashes of the row values, so the result does not depend on row order. Texts are shuffled only if
    there are too many duplicate keys to broadcast.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    _, representatives_df = _find_representatives(fingerprints_df, max_distance, code)
    key_counts_df = fingerprints_df.groupBy("key").count()
    keys_df = key_counts_df.join(representatives_df, "key", "left").withColumn(
        "leads", isnotnull("component")
    )
    duplicate_keys_df = materialize(
        keys_df.filter("NOT leads OR count > 1").select("key", "leads")
    )
    rows_df = docs_df.select(_document_key(), struct("*").alias("row"))
    join_rows = partial(
        lookup, rows_df, on="key", hot_keys=HotKeys(fingerprints_df), null_safe=False
    )
    deduped_df = join_rows(duplicate_keys_df, how="left_anti")
    tied_keys_df = duplicate_keys_df.filter("leads")
    if not tied_keys_df.isEmpty():
        min_hash_row = min_by("row", xxhash64(col("row").cast("string")))
        deduped_df = deduped_df.union(
            join_rows(tied_keys_df, how="left_semi").groupBy("key").agg(min_hash_row)
        )
    return deduped_df.select("row.*")
