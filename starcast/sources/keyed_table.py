"""A merge-on-read table with one row per key that supports upserts without a full rewrite."""

from collections import deque
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starcast.sources import files
from starcast.sources.editions import Edition, iter_committed_editions, publish

# A part is compacted with the newer parts once their combined size reaches this fraction of its own.
_COMPACTION_THRESHOLD = 0.5


class KeyedTable:
    """A table stored as a base part plus deltas, each an edition in ``folder`` that lists the older parts it extends.

    An upsert is atomic and writes only its own rows. For each key, readers get the row with the greatest
    ``newest_by`` values, with ties going to the last write, so upserts are idempotent. Concurrent writers are not
    supported.

    When there are more than ``max_parts`` parts, the newest are compacted, stopping at the first part that is much
    larger than their combined size. The base is therefore only rewritten once the deltas reach half its size. A writer
    deletes a superseded part that it wrote itself once ``grace`` more have been superseded, unless its own ``read``
    returned that part. Parts from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_parts: int = 20,
        grace: int = 40,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.newest_by = newest_by
        self.max_parts, self.grace = max_parts, grace
        self._removable: dict[int, Edition] = {}
        self._superseded: deque[Edition] = deque()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        self._publish(rows, below=[], instead_of=self._parts())

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows``, which must be unique by key."""
        existing_parts = self._parts()
        parts = [self._publish(rows, existing_parts), *existing_parts]
        if len(parts) > self.max_parts:
            sizes = [files.size(self.spark, part.location("rows")) for part in parts]
            n_to_merge = 2
            while (
                n_to_merge < len(parts)
                and sum(sizes[:n_to_merge]) >= _COMPACTION_THRESHOLD * sizes[n_to_merge]
            ):
                n_to_merge += 1
            self._publish(
                self._content(parts[:n_to_merge]),
                parts[n_to_merge:],
                instead_of=parts[:n_to_merge],
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        for part in parts:
            self._removable.pop(part.number, None)
        return self._content(parts)

    def _content(self, parts: Sequence[Edition]) -> DataFrame:
        *delta_dfs, base_df = (
            part.read("rows").withColumn("_edition", lit(part.number)) for part in parts
        )
        if not delta_dfs:
            return base_df.drop("_edition")
        # Deduplicate only the upserted keys, which avoids shuffling the base as long as there are few of them.
        upserts_df = reduce(DataFrame.unionByName, delta_dfs)
        upsert_keys_df = upserts_df.select(struct(*self.keys).alias("_key"))
        join_condition = struct(*self.keys) == col("_key")
        candidates_df = base_df.join(
            upsert_keys_df, join_condition, "left_semi"
        ).unionByName(upserts_df)
        return (
            base_df.join(upsert_keys_df, join_condition, "left_anti")
            .unionByName(self._winners(candidates_df))
            .drop("_edition")
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        order_columns = [*self.newest_by, "_edition"]
        value_columns = [
            name for name in rows.columns if name not in (*self.keys, *order_columns)
        ]
        latest_record = F.max(struct(*order_columns, *value_columns)).alias("_winner")
        return (
            rows.groupBy(*self.keys).agg(latest_record).select(*self.keys, "_winner.*")
        )

    def _publish(
        self,
        rows: DataFrame,
        below: Sequence[Edition],
        instead_of: Sequence[Edition] = (),
    ) -> Edition:
        with publish(self.spark, self.folder) as edition:
            edition.write("rows", rows)
            edition.notes["below"] = [part.number for part in below]
        self._removable[edition.number] = edition
        self._superseded.extend(
            filter(
                None, (self._removable.pop(part.number, None) for part in instead_of)
            )
        )
        while len(self._superseded) > self.grace:
            self._superseded.popleft().retract()
        return edition

    def _parts(self) -> list[Edition]:
        """Return the editions that make up the table, newest first."""
        latest = next(iter_committed_editions(self.spark, self.folder), None)
        return (
            [
                latest,
                *iter_committed_editions(
                    self.spark,
                    self.folder,
                    lambda number: number in latest.notes["below"],
                ),
            ]
            if latest
            else []
        )
