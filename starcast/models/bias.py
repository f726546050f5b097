"""The additive bias model: ``prediction = mu + one effect per key``.

Effects are fitted once each, in order, on the residuals of the earlier ones::

    effect[value] = sum(rating - mu - earlier effects) / (n + lam)

``lam`` shrinks the effects of rare values towards zero; at 0 they are plain means. All values are in stars.
The fit is linear in the ratings, so dividing an effect or an error by their standard deviation gives it in z units.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, sqrt, zeroifnull

from starcast.functions.columns import sum_columns, double
from starcast.operators.joins import (
    HotKeys,
    fits_broadcast,
    lookup,
    lookup_in_place,
    get_shuffle_partitions,
)
from starcast.operators.rows import union_with_label
from starcast.sources.buckets import BucketSpec
from starcast.sources.editions import Edition
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize

DEFAULT_LAMBDA = 5.0

MOVIE_USER_KEYS = ("movie_id", "user_id")
FULL_MODEL_KEYS = ("movie_id", "bin", "user_id", "day_count", "genres")

_EFFECT_NAMES = {"movie_id": "movie", "user_id": "user", "day_count": "frequency"}


def effect_name(key: str) -> str:
    """Return the name used in reports for a key column's effect."""
    return _EFFECT_NAMES.get(key, key)


def effect_column(key: str) -> str:
    """Return the name of the column that ``BiasModel.with_effects`` adds for a key."""
    return f"{effect_name(key)}_effect"


def count_and_mean(ratings: DataFrame) -> tuple[int, float | None]:
    """Return the number of ratings and their mean."""
    return tuple(ratings.agg(count("rating"), avg("rating")).first())


def as_totals(ratings: DataFrame) -> DataFrame:
    """Represent each rating as a single-row aggregate, with ``n`` set to 1 and ``total`` to the rating."""
    return ratings.withColumns({"n": lit(1), "total": col("rating")})


@dataclass(frozen=True)
class BiasModel:
    """A model fitted to ``n`` ratings with mean ``mu``. ``effects`` maps each key column to a table ``key, n, value``.

    The tables for the keys in ``in_buckets`` are bucketed, so scoring joins them without shuffling them.
    """

    n: int
    mu: float | None
    lam: float
    effects: dict[str, DataFrame]
    in_buckets: frozenset[str] = frozenset()

    def with_effects(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Add one column per effect, null where the key value was not seen in training.

        Broadcastable tables are joined last, so that their values are not carried through the shuffle joins.
        """
        hot_keys = hot_keys or HotKeys(df, *self.effects)
        joined = df
        can_broadcast = {
            key: key not in self.in_buckets and fits_broadcast(table)
            for key, table in self.effects.items()
        }
        for key in sorted(self.effects, key=can_broadcast.get):
            join_fn = lookup_in_place if key in self.in_buckets else lookup
            table = self.effects[key].select(
                key, col("value").alias(effect_column(key))
            )
            joined = join_fn(joined, table, key, hot_keys=hot_keys)
        return joined.select(*df.columns, *map(effect_column, self.effects))

    def prediction(self, fill_missing: bool = False) -> Column:
        """Return the unclipped sum of ``mu`` and the columns added by ``with_effects``.

        A missing effect makes the result null, or counts as zero with ``fill_missing``.
        """
        effects = [col(effect_column(key)) for key in self.effects]
        return sum_columns(
            [double(self.mu), *(map(zeroifnull, effects) if fill_missing else effects)]
        )

    def predict(
        self, df: DataFrame, fill_missing: bool = False, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add ``pred`` to a batch or streaming DataFrame that has the model's key columns."""
        return self.with_effects(df, hot_keys).select(
            *df.columns, self.prediction(fill_missing).alias("pred")
        )

    def levels(self, keys: Sequence[str] | None = None) -> DataFrame:
        """Union the effects of ``keys`` (default: all) into ``effect, level, n, value``, with string levels."""
        tables = {
            effect_name(key): self.effects[key].select(
                col(key).cast("string").alias("level"), "n", "value"
            )
            for key in keys or self.effects
        }
        return union_with_label("effect", tables)

    def save(
        self,
        edition: Edition,
        name: str = "model",
        buckets: int | None = None,
        **extra_tables: DataFrame,
    ) -> None:
        """Write the model and any ``extra_tables`` to an edition.

        ``buckets`` sets the bucket count for the movie and user effects. If omitted, they are bucketed only when too
        large to broadcast, with one bucket per shuffle partition.
        """
        table_names = {key: f"{name}/{effect_name(key)}" for key in self.effects}
        for key, table in self.effects.items():
            if key in MOVIE_USER_KEYS and (buckets or not fits_broadcast(table)):
                edition.buckets[table_names[key]] = BucketSpec(
                    key, buckets or get_shuffle_partitions(edition.spark)
                )
        edition.write_all(
            {table_names[key]: table for key, table in self.effects.items()}
            | extra_tables
        )
        edition.notes[name] = {
            "n": self.n,
            "mu": self.mu,
            "lam": self.lam,
            "keys": list(self.effects),
        }

    @classmethod
    def load(cls, edition: Edition, name: str = "model") -> "BiasModel":
        """Load a model written by ``save``."""
        metadata = edition.notes[name]
        table_names = {key: f"{name}/{effect_name(key)}" for key in metadata["keys"]}
        bucketed_keys = frozenset(
            key for key in table_names if table_names[key] in edition.buckets
        )
        return cls(
            metadata["n"],
            metadata["mu"],
            metadata["lam"],
            {key: edition.read(table_names[key]) for key in table_names},
            bucketed_keys,
        )


@dataclass(frozen=True)
class BiasModels:
    """One ``BiasModel`` per ``lam``, sharing effect tables with one ``value_<i>`` column per model."""

    n: int
    mu: float | None
    lams: tuple[float, ...]
    effects: dict[str, DataFrame]

    def _with_value(self, value: Column, lam: float) -> BiasModel:
        effects = {
            key: table.select(key, "n", value.alias("value"))
            for key, table in self.effects.items()
        }
        return BiasModel(self.n, self.mu, lam, effects)

    def __getitem__(self, index: int) -> BiasModel:
        return list(self)[index]

    def __iter__(self) -> Iterator[BiasModel]:
        return (
            self._with_value(col(f"value_{i}"), lam) for i, lam in enumerate(self.lams)
        )

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Like ``BiasModel.with_effects``, but each effect is an array with one value per model."""
        values = array(*(f"value_{i}" for i in range(len(self.lams))))
        return self._with_value(values, self.lams[0]).with_effects(df)


@dataclass(frozen=True)
class Residuals:
    """Aggregated residuals: each row of ``cells`` sums ``n`` ratings, minus the effects fitted so far.

    Fitting needs only these sums, so rows can be aggregated to the coarsest ``grain`` the remaining effects allow.
    There is one sum column for each of ``lams``, so several models are fitted in the same passes over the data.
    """

    cells: DataFrame
    mu: float | None
    lams: tuple[float, ...]
    hot_keys: HotKeys
    grain: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, ratings: DataFrame, mu: float | None, lams: Sequence[float]
    ) -> "Residuals":
        """Create residuals with one row per rating, for ratings whose mean is ``mu``."""
        return cls.of_totals(as_totals(ratings), mu, lams)

    @classmethod
    def of_totals(
        cls, totals: DataFrame, mu: float | None, lams: Sequence[float]
    ) -> "Residuals":
        """Create residuals from a pre-aggregated table with ``n`` and ``total``."""
        if min(lams) < 0:
            raise ValueError("lam cannot be negative")
        sums = {f"sum_{i}": col("total") for i in range(len(lams))}
        return cls(
            totals.withColumns(sums).drop("total"), mu, tuple(lams), HotKeys(totals)
        )

    def pool(self, *keys: str) -> "Residuals":
        """Aggregate the counts and sums by ``keys``, dropping all other columns."""
        sums = [F.sum(name).alias(name) for name in ("n", *self._columns("sum"))]
        return replace(self, grain=keys).transform(
            lambda df: df.groupBy(*keys).agg(*sums)
        )

    def transform(
        self, func: Callable[[DataFrame], DataFrame], *next_keys: str
    ) -> "Residuals":
        """Apply ``func`` to ``cells``, to add key columns or to materialize it for fitting ``next_keys``."""
        transformed = func(self.cells)
        return replace(
            self,
            cells=transformed,
            hot_keys=HotKeys(transformed, *next_keys, unique=self.grain),
        )

    def fit(self, key: str) -> DataFrame:
        """Fit and materialize the effect table for ``key``, with one value column per ``lam``.

        ``mu`` is subtracted after summing. Sums of star ratings are exact, so movies with the same count and total get
        exactly the same effect, regardless of row order.
        """
        return materialize(self.pool(key).effect(key))

    def effect(self, key: str) -> DataFrame:
        """Like ``fit``, for residuals that are already aggregated by ``key``."""
        n = col("n")
        values = [
            ((col(sum_col) - n * double(self.mu)) / (n + lam)).alias(value_col)
            for sum_col, value_col, lam in zip(
                self._columns("sum"), self._columns("value"), self.lams
            )
        ]
        return self.cells.select(key, "n", *values)

    def minus(
        self,
        effect: DataFrame,
        on: str | Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> "Residuals":
        """Return the residuals after subtracting a fitted effect from every rating."""
        joined = lookup(
            self.cells,
            effect.drop("n"),
            on,
            sized_like=sized_like,
            hot_keys=self.hot_keys,
            by_hash=True,
        )
        return self.left_in(joined)

    def left_in(self, joined: DataFrame) -> "Residuals":
        """Like ``minus``, given ``cells`` already joined to the effect table."""
        value_cols = self._columns("value")
        residual_sums = {
            sum_col: expr(f"{sum_col} - n * {value_col}")
            for sum_col, value_col in zip(self._columns("sum"), value_cols)
        }
        return replace(self, cells=joined.withColumns(residual_sums).drop(*value_cols))

    def fit_in_order(self, keys: Sequence[str]) -> dict[str, DataFrame]:
        """Fit each key's effect on the residuals of the earlier ones."""
        effects, residuals = {}, self
        for key in keys:
            effects[key] = residuals.fit(key)
            if key != keys[-1]:
                residuals = residuals.minus(effects[key], key)
        return effects

    def combine(self, effects: dict[str, DataFrame]) -> DataFrame:
        """Sum several effects into a single effect table keyed on ``grain``."""
        initial_cols = {
            "n": lit(1),
            **{sum_col: lit(0.0) for sum_col in self._columns("sum")},
        }
        negated = replace(self, cells=self.cells.withColumns(initial_cols))
        for key, effect in effects.items():
            negated = negated.minus(effect, key)
        value_exprs = [
            f"-{sum_col} AS {value_col}"
            for sum_col, value_col in zip(self._columns("sum"), self._columns("value"))
        ]
        return negated.cells.selectExpr(*self.grain, *value_exprs)

    def models(self, effects: dict[str, DataFrame], n: int) -> BiasModels:
        """Build the models from effect tables that were fitted to ``n`` ratings."""
        return BiasModels(n, self.mu, self.lams, effects)

    def _columns(self, prefix: str) -> list[str]:
        return [f"{prefix}_{i}" for i in range(len(self.lams))]


def fit_first_effect(
    totals: DataFrame, key: str, lams: Sequence[float]
) -> tuple[int, Residuals, DataFrame]:
    """Return the number of ratings in ``totals``, the initial residuals, and the effect table for the first key.

    A single pass yields the effect, the global mean, and the hot keys.
    """
    key_totals = totals.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    key_totals, (n, mu) = store_and_observe(
        key_totals, ["coalesce(sum(n), 0)", "sum(total) / sum(n)"]
    )
    residuals = Residuals.of_totals(totals, mu, lams)
    residuals.hot_keys.asking(HotKeys(key_totals, weight="n"), key)
    return n, residuals, Residuals.of_totals(key_totals, mu, lams).effect(key)


def fit_effects_from_totals(
    totals: DataFrame,
    keys: Sequence[str] = MOVIE_USER_KEYS,
    lam: float = DEFAULT_LAMBDA,
) -> BiasModel:
    """Like ``fit_effects``, for pre-aggregated rows with a rating count ``n`` and sum ``total``."""
    n, residuals, first_effect = fit_first_effect(totals, keys[0], [lam])
    remaining_effects = (
        residuals.minus(first_effect, keys[0]).fit_in_order(keys[1:])
        if keys[1:]
        else {}
    )
    return residuals.models({keys[0]: first_effect, **remaining_effects}, n)[0]


def fit_effects(
    ratings: DataFrame,
    keys: Sequence[str] = MOVIE_USER_KEYS,
    lam: float = DEFAULT_LAMBDA,
) -> BiasModel:
    """Fit one effect per key column, in order, on rows with a non-null rating."""
    return fit_effects_from_totals(as_totals(ratings), keys, lam)


def compare_shrinkage(
    unregularized: BiasModel, regularized: BiasModel, keys: Sequence[str]
) -> DataFrame:
    """Return two models' effects side by side: ``effect, level, n, sqrt_n, original, regularized``."""
    combined = (
        unregularized.levels(keys)
        .withColumnRenamed("value", "original")
        .unionByName(
            regularized.levels(keys).withColumnRenamed("value", "regularized"),
            allowMissingColumns=True,
        )
    )
    return combined.groupBy("effect", "level", "n").agg(
        sqrt("n").alias("sqrt_n"),
        F.max("original").alias("original"),
        F.max("regularized").alias("regularized"),
    )
