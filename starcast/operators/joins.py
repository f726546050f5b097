"""Skew-aware many-to-one joins against lookup tables of any size.

Catalogs, user tables and fitted effects all grow with the data, so none is broadcast without a size check. Larger
tables use a shuffle join in which hot keys, such as a shared guest account or a hit movie, are salted to spread
their rows across all partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from starcast.functions.columns import row_hash
from starcast.sources.scratch import materialize

# A join key: one or more column names.
Key = str | Sequence[str]

_SALT_COLUMN = "_salt"
_MIN_SALTS = 64
_SAMPLE_FRACTION = 0.01
_GROUPS_PER_PARTITION = 16

# Per-task limit on the on-disk size of a hash join's build side. The in-memory hash table is about ten times larger.
_MAX_HASH_JOIN_BYTES = 8 << 20

# Keys that are never null can use plain equality, which keeps Spark's fast path for integer keys.
_NON_NULL_KEYS = frozenset({"user_id", "movie_id", _SALT_COLUMN})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size, as Spark's statistics have it, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize the table unless it is already known to be small enough to broadcast.

    Spark estimates an aggregate to be about as large as its input. Materializing it exposes the actual size, which
    can avoid shuffling the other side of a join.
    """
    return table if fits_broadcast(table) else materialize(table)


def _columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


def is_hot_key(n: Column, total: Column | int, spark: SparkSession) -> Column:
    """Return whether a key value with ``n`` of ``total`` rows would fill over half of an average shuffle partition.

    This limits the number of hot values to twice the number of partitions.
    """
    return n * 2 * get_shuffle_partitions(spark) > total


class HotKeys:
    """Lazily detects hot keys: key values with too many rows for a single task.

    The first request also covers all ``expected`` keys, using one sample. Sampling affects only partitioning, never
    results. For pre-aggregated rows, ``weight`` names the count column and all rows are scanned instead of a sample.
    ``unique`` is a key with one row per value, which needs no scan, or no shuffle if ``weight`` is set. A value with
    more than roughly ``most`` rows is hot regardless of the partition count.

    A streaming DataFrame cannot be sampled in advance, so it reports no hot keys. Pass the rows received so far as a
    proxy instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        *expected: Key,
        unique: Key = (),
        weight: str | None = None,
        most: int | None = None,
    ):
        self._rows = rows
        self._expected = list(map(_columns, expected))
        self._weight = weight
        self._most = most
        self._unique = _columns(unique)
        self._found: dict[tuple[str, ...], list[int]] = {
            () if weight else self._unique: []
        }
        self._deputies: dict[tuple[str, ...], HotKeys] = {}

    def knowing(self, hashes: Mapping[Key, list[int]]) -> "HotKeys":
        """Seed the cache with hot key hashes computed in another pass."""
        self._found.update(
            {_columns(key): hot_hashes for key, hot_hashes in hashes.items()}
        )
        return self

    def asking(self, delegate: "HotKeys", *keys: Key) -> "HotKeys":
        """Delegate ``keys`` to the detector of a table that has the same skew and is smaller or already scanned."""
        self._deputies.update(dict.fromkeys(map(_columns, keys), delegate))
        return self

    def hashes(self, key: Key) -> list[int]:
        """Return the ``row_hash`` of each hot value of ``key``. See ``is_hot_key``."""
        key = _columns(key)
        if key in self._deputies:
            return self._deputies[key].hashes(key)
        if key not in self._found and not self._rows.isStreaming:
            self._search(
                sorted(
                    {key, *self._expected} - self._found.keys() - self._deputies.keys()
                )
            )
        return self._found.get(key, [])

    def _search(self, keys: Sequence[tuple[str, ...]]) -> None:
        hashes = array(*(row_hash(*key) for key in keys)).alias("hashes")
        if self._weight:
            rows = self._rows.select(hashes, col(self._weight).alias("n"))
        else:
            sample = self._rows.select(*sorted(set().union(*keys))).sample(
                _SAMPLE_FRACTION, seed=0
            )
            rows = sample.select(hashes, lit(1).alias("n"))
        values = rows.select(posexplode("hashes").alias("place", "hash"), "n")
        counts = (
            values
            if keys == [self._unique]
            else values.groupBy("place", "hash").agg(F.sum("n").alias("n"))
        )
        total = counts.agg(F.sum("n") / len(keys)).scalar()
        is_hot = is_hot_key(col("n"), total, rows.sparkSession)
        if self._most:
            is_hot |= col("n") > self._most * (1 if self._weight else _SAMPLE_FRACTION)
        hot_rows = counts.filter(is_hot).collect()
        self._found.update(
            {
                key: [row.hash for row in hot_rows if row.place == i]
                for i, key in enumerate(keys)
            }
        )


def _deterministic_row_hash(rows: DataFrame) -> Column:
    """Return a per-row hash that is stable across task retries.

    Random numbers, post-shuffle positions and doubles, which may be order-dependent sums, are not stable and are
    excluded. Duplicates are distinguished by partition ID and, when read directly from Parquet, by row index.
    """
    stable_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    with suppress(AnalysisException):
        metadata = rows.metadataColumn("_metadata")
        if "row_index" in rows.select(metadata).schema[0].dataType.names:
            stable_cols.append(metadata["row_index"])
    return xxhash64(spark_partition_id(), *stable_cols)


def salted_hash(rows: DataFrame, key: str, hot_keys: HotKeys) -> Column:
    """Return a hash of ``key``, salted per row for hot values."""
    salt = when(row_hash(key).isin(hot_keys.hashes(key)), _deterministic_row_hash(rows))
    return xxhash64(lit(key), key, salt)


@dataclass(frozen=True)
class BucketPartitioner:
    """Hash-partitions rows by ``keys`` into ``n_lots`` buckets, spreading ``hot`` values across all buckets."""

    keys: Sequence[str]
    hot: list[int]
    n_lots: int

    def lot(self, rows: DataFrame) -> Column:
        """Return each row's bucket ID."""
        key_hash = row_hash(*self.keys)
        return self._lot_of(
            when(key_hash.isin(self.hot), _deterministic_row_hash(rows)).otherwise(
                key_hash
            )
        )

    def lots(self) -> Column:
        """Return a generator expression that emits the ID of every bucket that can contain a row's key."""
        key_hash = row_hash(*self.keys)
        all_buckets = sequence(lit(0), lit(self.n_lots - 1))
        return explode(
            when(key_hash.isin(self.hot), all_buckets).otherwise(
                array(self._lot_of(key_hash))
            )
        )

    def _lot_of(self, hash_value: Column) -> Column:
        return pmod(hash_value, self.n_lots).cast("int")


def rebalance_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows with equal ``keys`` while allowing Spark to split skewed partitions.

    Scattered rows each produce their own partial aggregate. When that is much wider than a row, co-locating the rows
    first uses less memory and shuffles far less data.
    """
    group = pmod(
        row_hash(*keys),
        _GROUPS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
    )
    return rows.withColumn("_group", group).hint("rebalance", "_group").drop("_group")


def _prepare_salted_join(
    rows: DataFrame, keys: list[str], hot_hashes: list[int]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame], list[str]]:
    """Return the rows with hot keys salted, a function that replicates a table's rows per salt, and the join keys."""
    if not hot_hashes:
        return rows, lambda table: table, keys
    key_hash = row_hash(
        *(col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    n_salts = when(
        key_hash.isin(hot_hashes),
        max(get_shuffle_partitions(rows.sparkSession), _MIN_SALTS),
    ).otherwise(1)
    row_salt = pmod(_deterministic_row_hash(rows), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return (
        rows.withColumn(_SALT_COLUMN, row_salt.cast("int")),
        lambda table: table.withColumn(_SALT_COLUMN, all_salts),
        [*keys, _SALT_COLUMN],
    )


def salt_hot_keys(
    rows: DataFrame, key: str, hot_hashes: list[int]
) -> tuple[DataFrame, list[str]]:
    """Return the salted rows and their grouping columns: ``key``, plus a salt column if any value is hot.

    Rows partitioned by these columns can be aggregated by them without another shuffle.
    """
    return _prepare_salted_join(rows, [key], hot_hashes)[0].withColumnRenamed(
        _SALT_COLUMN, "_share"
    ), ([key, "_share"] if hot_hashes else [key])


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, null-safe by default. Does not handle skew, so use it only when no key is hot."""
    renamed = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {'<=>' if null_safe and key not in _NON_NULL_KEYS else '='} `{right_key}`"
        for key, right_key in renamed.items()
    )
    return rows.join(table.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Key,
    how: str = "left",
    *,
    sized_like: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    null_safe: bool = True,
    by_hash: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on identically named columns. With ``null_safe``, null keys match each other.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With no keys, the table's single row is added to
    every row.

    ``sized_like`` is a materialized table at least as large as ``table`` that replaces it in the size check, since
    Spark cannot estimate the size of a join result. ``hot_keys`` lets repeated or chained lookups share one sample of
    their source rows. ``by_hash`` uses a shuffle hash join instead of a sort-merge join if the table's partitions are
    small enough. Prefer it when the result is aggregated next; sorted rows compress better when written.
    """
    keys = list(_columns(on))
    if not keys:
        return rows.withColumn("_only", table.select(struct("*")).scalar()).select(
            *rows.columns, "_only.*"
        )
    size_proxy = table if sized_like is None else sized_like
    if fits_broadcast(size_proxy):
        return join_on(rows, broadcast(table), keys, how, null_safe)
    rows, replicate, keys = _prepare_salted_join(
        rows, keys, (hot_keys or HotKeys(rows)).hashes(keys)
    )
    table = replicate(table)
    if by_hash and _estimate_size_bytes(
        size_proxy
    ) <= _MAX_HASH_JOIN_BYTES * get_shuffle_partitions(rows.sparkSession):
        table = table.hint("shuffle_hash")
    return join_on(rows, table, keys, how, null_safe).drop(_SALT_COLUMN)


def lookup_with_partial_broadcast(
    rows: DataFrame, table: DataFrame, key: str, weight: str
) -> DataFrame:
    """Left-join ``rows`` to a materialized table whose ``weight`` column holds each key's row count in ``rows``.

    If the table is too large to broadcast, its most frequent keys are still broadcast and only the remaining rows are
    shuffled. Null keys never match, and ``weight`` is dropped from the result.
    """

    def left_lookup(left: DataFrame, right: DataFrame) -> DataFrame:
        hot_keys = HotKeys(right, unique=key, weight=weight)
        return lookup(
            left,
            right.drop(weight),
            key,
            sized_like=table,
            hot_keys=hot_keys,
            null_safe=False,
            by_hash=True,
        )

    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if broadcast_threshold <= 0 or fits_broadcast(table):
        return left_lookup(rows, table)
    # Target half of the broadcast threshold as a safety margin, since row sizes vary.
    weight_cutoff = table.agg(
        zeroifnull(
            percentile_approx(
                weight, 1 - broadcast_threshold / 2 / _estimate_size_bytes(table)
            )
        )
    ).first()[0]
    frequent = (
        table.filter(col(weight) > weight_cutoff)
        .drop(weight)
        .withColumn("_popular", col(key))
    )
    joined = join_on(rows, broadcast(frequent), [key], null_safe=False)
    # Spark cannot infer a filter on the input rows from this predicate, so both branches reuse any upstream shuffle.
    is_resolved = col(key).eqNullSafe(col("_popular"))
    remaining = left_lookup(
        joined.filter(~is_resolved).select(rows.columns),
        table.filter(col(weight) <= weight_cutoff),
    )
    return joined.filter(is_resolved).drop("_popular").unionByName(remaining)


def lookup_in_place(
    rows: DataFrame, table: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join ``rows`` to a table bucketed by a unique bigint key, shuffling only ``rows``.

    Salting would defeat the bucketing. Instead, the table's entries for the few hot keys are broadcast, and rows with
    those keys are routed to arbitrary buckets, where any match is ignored.
    """
    hot_hashes = (hot_keys or HotKeys(rows)).hashes(key)
    if not hot_hashes:
        return join_on(rows, table.hint("merge"), [key], null_safe=False)
    is_hot = row_hash(col(key).try_cast(rows.schema[key].dataType)).isin(hot_hashes)
    value_cols = [name for name in table.columns if name != key]
    hot_table = materialize(
        table.filter(is_hot).select(key, struct(*value_cols).alias("_hot"))
    )
    bucketed_table = table.select(
        col(key).alias("_route"), struct(*value_cols).alias("_cold")
    )
    routed = rows.withColumn(
        "_route", when(is_hot, _deterministic_row_hash(rows)).otherwise(col(key))
    )
    joined = join_on(routed, bucketed_table.hint("merge"), ["_route"], null_safe=False)
    joined = join_on(joined, broadcast(hot_table), [key], null_safe=False)
    matched_values = when(is_hot, col("_hot")).otherwise(col("_cold"))
    return joined.select(
        *rows.columns, *(matched_values[name].alias(name) for name in value_cols)
    )


class RepeatedLookups(AbstractContextManager):
    """``lookup`` for iterative jobs that repeatedly join the same materialized rows to new tables on non-null keys.

    When a key's tables are too large to broadcast, the rows are salted, partitioned and sorted by that key once and
    cached until the context exits, so later joins shuffle only the tables. Cached partitions lost with an executor
    are recomputed from the materialized rows. If the rows are not materialized, pass the ``hot_keys`` of their source
    and call ``by`` with their key first, so that they are computed only once.
    """

    def __init__(
        self, rows: DataFrame, *expected: Key, hot_keys: HotKeys | None = None
    ):
        self.rows = rows
        self.hot_keys = hot_keys or HotKeys(rows, *expected)
        self._arranged: dict[tuple[str, ...], tuple] = {}

    def _arrange(self, key: Key) -> tuple:
        key = _columns(key)
        if key not in self._arranged:
            rows, replicate, keys = _prepare_salted_join(
                self.rows, list(key), self.hot_keys.hashes(key)
            )
            partitioned = rows.repartition(
                get_shuffle_partitions(rows.sparkSession), *keys
            ).sortWithinPartitions(*keys)
            # Spark uses a cached DataFrame's partitioning only after the cache is populated.
            partitioned.persist().count()
            self._arranged[key] = partitioned, replicate, keys
        return self._arranged[key]

    def by(self, key: Key) -> DataFrame:
        """Return the cached rows partitioned by ``key``, so aggregating by it shuffles about one row per value."""
        return self._arrange(key)[0].drop(_SALT_COLUMN)

    def lookup(
        self,
        table: DataFrame,
        key: Key,
        how: str = "left",
        sized_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join the rows to ``table``."""
        if fits_broadcast(table if sized_like is None else sized_like):
            rows = self.by(key) if _columns(key) in self._arranged else self.rows
            return join_on(rows, broadcast(table), _columns(key), how, null_safe=False)
        partitioned, replicate, keys = self._arrange(key)
        return join_on(partitioned, replicate(table), keys, how, null_safe=False).drop(
            _SALT_COLUMN
        )

    def __exit__(self, *exc_info) -> None:
        for partitioned, _, _ in self._arranged.values():
            partitioned.unpersist()
