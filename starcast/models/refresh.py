"""Incremental refresh of a saved movie and user bias model from new rating events.

A model folder holds two kinds of version. A *base* version stores the model fitted on one snapshot of the rating log,
along with that snapshot's totals per user and movie. A *refreshed* version stores all events ingested so far and the
model fitted on those events plus one base. A refresh reads the stored totals, so it cannot combine a model with a log
that has changed since the model was fitted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starcast.functions.columns import row_hash
from starcast.models.bias import (
    MOVIE_USER_KEYS,
    BiasModel,
    effect_name,
    fit_effects_from_totals,
)
from starcast.operators.profile import rating_totals
from starcast.operators.rows import union_with_label, filter_rated
from starcast.sources.editions import Edition, iter_committed_editions, publish
from starcast.sources.scratch import materialize

_COLUMNS = ("user_id", "movie_id", "rating")
_TOTALS = "pair_totals"
_ABSORBED = "absorbed_events"


def _find_latest_version_with_table(
    table: str, df: DataFrame, folder: str
) -> Edition | None:
    return next(
        (
            version
            for version in iter_committed_editions(df.sparkSession, folder)
            if table in version.schemas
        ),
        None,
    )


def get_or_create_base_version(folder: str, ratings: DataFrame) -> Edition:
    """Return the latest base version if it was fitted on exactly these ratings, otherwise publish a new one."""
    checksum = F.sum(row_hash(*_COLUMNS).cast("decimal(28, 0)")).cast("string")
    digest = list(ratings.agg(count("*"), checksum).first())
    base = _find_latest_version_with_table(_TOTALS, ratings, folder)
    if base is None or base.notes["log_digest"] != digest:
        with publish(ratings.sparkSession, folder) as base:
            fit_effects_from_totals(
                base.write(_TOTALS, rating_totals(ratings, *MOVIE_USER_KEYS))
            ).save(base)
            base.notes["log_digest"] = digest
    return base


def refresh_saved_model(folder: str, base: Edition, feed: DataFrame) -> BiasModel:
    """Refit the model on ``base`` plus all events from this and earlier feeds, and publish it to ``folder``.

    The refresh is idempotent: redelivered or replayed events count once, and no version is published if nothing has
    changed.
    """
    events = filter_rated(feed).select("event_id", *_COLUMNS).distinct()
    last_refresh = _find_latest_version_with_table(_ABSORBED, feed, folder)
    if last_refresh:
        new_events = materialize(
            events.join(last_refresh.read(_ABSORBED), "event_id", "left_anti")
        )
        if last_refresh.notes.get("base") == base.number and new_events.isEmpty():
            return BiasModel.load(last_refresh)
        events = last_refresh.read(_ABSORBED).unionByName(new_events)
    with publish(feed.sparkSession, folder) as version:
        event_totals = rating_totals(version.write(_ABSORBED, events), *MOVIE_USER_KEYS)
        fit_effects_from_totals(base.read(_TOTALS).unionByName(event_totals)).save(
            version
        )
        version.notes["base"] = base.number
    return BiasModel.load(version)


def compare_effects(old: BiasModel, new: BiasModel) -> DataFrame:
    """Compare two models' movie and user effects, returning ``effect, id, n_old, n_new, value_old, value_new``."""

    def compare_effect(key: str) -> DataFrame:
        old_effects = old.effects[key].selectExpr(
            key, "n AS n_old", "value AS value_old"
        )
        return (
            new.effects[key]
            .join(old_effects, key, "left")
            .selectExpr(
                f"{key} AS id",
                "coalesce(n_old, 0) AS n_old",
                "n AS n_new",
                "value_old",
                "value AS value_new",
            )
        )

    return union_with_label(
        "effect", {effect_name(key): compare_effect(key) for key in MOVIE_USER_KEYS}
    )
