"""Chapters of the study report. Every table is small, with one row per period, model or other low-cardinality key."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from starcast.models.tuning import best_lambda
from starcast.operators.features import Scaler
from starcast.operators.joins import join_on
from starcast.operators.profile import rollup_averages
from starcast.operators.rows import union_with_label
from starcast.sources.documents import NO_VALUE, Chapter, ReportTable, label
from starcast.sources.editions import Edition
from starcast.sources.scratch import run_concurrently

TITLE = "Rating study"
MEAN_DECIMALS = 3
ERROR_DECIMALS = 5

_SPLIT_NAMES = ("dev", "validation", "train", "test", "dropped")


def _load_exhibit(
    study: Edition, name: str, caption: str, columns: dict, *order_by
) -> ReportTable:
    return ReportTable(
        name.removeprefix("review/"), caption, study.read(name), columns, order_by
    )


def _build_period_exhibit(
    table: DataFrame, period_col: str, heading: str, extra_cols: dict | None = None
) -> ReportTable:
    columns = {
        heading: period_col,
        "Ratings": label("n"),
        **(extra_cols or {}),
        "Mean": label("avg_rating", MEAN_DECIMALS),
    }
    caption = f"Number and mean of ratings by {heading[0].lower()}{heading[1:]}"
    return ReportTable(
        period_col, caption, table, columns, [asc_nulls_last(period_col)]
    )


def _build_summary_chapter(study: Edition) -> Chapter:
    metrics = (
        study.read("results")
        .orderBy("step")
        .select(label("rmse_z", ERROR_DECIMALS), "n_scored", "n_total")
    )
    (
        (baseline_rmse, _, _),
        *_,
        (test_rmse, _, _),
        (validation_rmse, n_scored, n_total),
    ) = metrics.collect()
    text = (
        f"Always predicting the mean misses a test rating by {baseline_rmse or NO_VALUE} standard deviations (root mean "
        f"square). With five regularised effects the error is {test_rmse or NO_VALUE}. On the validation set, which no "
        f"step before has seen, it is {validation_rmse or NO_VALUE} over the {n_scored:,} of {n_total:,} ratings whose "
        "effects are all known."
    )
    return Chapter("summary", "Summary", text)


def _build_data_chapter(study: Edition) -> Chapter:
    split_counts = {
        name: study.read(name).selectExpr(f"{i} AS place", "count(*) AS n")
        for i, name in enumerate(_SPLIT_NAMES)
    }
    quarantine_counts = study.read("quarantine").groupBy("source", "problem").count()
    quarantine_cols = {"File": "source", "Problem": "problem", "Lines": label("count")}
    measure_cols = {"Measure": "measure", "Value": label("value", ERROR_DECIMALS)}
    genre_cols = {
        "Genres": "genres",
        "Tags": "n_tags",
        "Ratings": label("n"),
        "Mean": label("avg_rating", MEAN_DECIMALS),
    }
    genre_order = desc("n"), asc_nulls_last("genres")
    report_tables = [
        ReportTable(
            "sets",
            "Ratings in each set",
            union_with_label("set", split_counts),
            {"Set": "set", "Ratings": label("n")},
            ["place"],
        ),
        ReportTable(
            "quarantine",
            "Lines set aside",
            quarantine_counts,
            quarantine_cols,
            ["source", "problem"],
        ),
        _load_exhibit(
            study,
            "review/distinct",
            "Different values",
            {"Of": "item", "Count": label("n")},
            "item",
        ),
        _load_exhibit(
            study,
            "review/measure",
            "Mean, median and skewness of the ratings",
            measure_cols,
            "measure",
        ),
        _load_exhibit(
            study,
            "review/top_genres",
            "The most rated genre combinations",
            genre_cols,
            *genre_order,
        ),
    ]
    text = (
        "A tenth of the ratings is kept for validation. The rest, dev, is reviewed below and then divided into train "
        "and test; test ratings of a user or movie that train lacks are dropped."
    )
    return Chapter("data", "The data", text, report_tables)


def _build_time_chapter(study: Edition) -> Chapter:
    rating_counts = study.read("review/rating_mix_by_year")
    half_star_counts = rating_counts.groupBy("year").agg(
        expr("sum(if(rating % 1 = 0.5, n, 0)) AS half")
    )
    by_year = study.read("review/year").join(half_star_counts, "year")
    year_cols = {
        "Thousands": label(col("n") / 1000),
        "Half stars, %": label(expr("100 * half / n"), 1),
    }
    title_counts = study.read("review/titles_by_release_year").withColumnRenamed(
        "n", "titles"
    )
    by_release_year = join_on(
        study.read("review/release_year"), title_counts, ["release_year"]
    )
    by_weekday_hour = study.read("review/weekday_hour").withColumn(
        "total", expr("n * avg_rating")
    )
    report_tables = [
        _build_period_exhibit(by_year, "year", "Year", year_cols),
        _build_period_exhibit(
            by_release_year, "release_year", "Release year", {"Titles": label("titles")}
        ),
        _build_period_exhibit(study.read("review/month"), "month", "Month"),
        _build_period_exhibit(
            study.read("review/day_of_month"), "mday", "Day of the month"
        ),
        _build_period_exhibit(
            rollup_averages(by_weekday_hour, "wday"), "wday", "Weekday (Sunday is 1)"
        ),
        _build_period_exhibit(rollup_averages(by_weekday_hour, "hour"), "hour", "Hour"),
    ]
    return Chapter(
        "time",
        "Ratings over time",
        "Times are in UTC, and release years come from the titles.",
        report_tables,
    )


def _build_statistics_chapter(study: Edition) -> Chapter:
    format_stat = partial(label, decimals=ERROR_DECIMALS)
    p_value_col = {"p": label("p_value", ERROR_DECIMALS)}
    correlations = {
        grain: study.read(f"review/{grain}_correlations").filter("x < y")
        for grain in ("year", "weekday_hour")
    }
    correlation_cols = {"Over": "grain", "Of": "x", "With": "y", "r": format_stat("r")}
    trend_cols = {
        "On": "predictor",
        "Slope": format_stat("slope"),
        "Intercept": format_stat("intercept"),
        "r": format_stat("r"),
        **p_value_col,
    }
    normality_cols = {
        "Over": "grain",
        "Of": "measure",
        "Periods": label("n"),
        "W": format_stat("w"),
        **p_value_col,
    }
    report_tables = [
        ReportTable(
            "correlations",
            "Correlations",
            union_with_label("grain", correlations),
            correlation_cols,
            ["grain", "x", "y"],
        ),
        _load_exhibit(
            study,
            "review/weekday_hour_trends",
            "Straight lines of the mean rating",
            trend_cols,
            "predictor",
        ),
        _load_exhibit(
            study,
            "review/normality_tests",
            "Shapiro-Wilk tests of normality",
            normality_cols,
            "grain",
            "measure",
        ),
    ]
    text = "Each year, and each hour of the week, counts once here, whatever its number of ratings."
    return Chapter("statistics", "Trends and tests", text, report_tables)


def _build_models_chapter(study: Edition) -> Chapter:
    stddev = Scaler.from_table(study.read("rating_scaler")).sd
    best_trial = best_lambda(study.read("lambda_sweep")).first()
    sweep_cols = {
        "Lambda": label("lam", 2),
        "Error, stars": label("rmse_stars", ERROR_DECIMALS),
    }
    metric_cols = {
        "Step": "step",
        "Model": "method",
        "Ratings": label("n_total"),
        "Scored": label("n_scored"),
    }
    metric_cols["Error, z"] = label("rmse_z", ERROR_DECIMALS)
    report_tables = [
        _load_exhibit(
            study,
            "lambda_sweep",
            "Test error of the movie and user model by strength",
            sweep_cols,
            "lam",
        ),
        _load_exhibit(
            study,
            "results",
            "Root mean square error of every model",
            metric_cols,
            "step",
        ),
    ]
    text = "Each effect is fitted on what the earlier ones leave, and lambda pulls thinly rated levels towards zero."
    if best_trial:
        text += f" Among the strengths below, the movie and user model does best at {best_trial['lam']:g}."
    if stddev:
        text += f" Errors in z are in standard deviations of the rating; one is {stddev:.{MEAN_DECIMALS}f} stars."
    return Chapter("models", "The models", text, report_tables)


def build_chapters(study: Edition) -> list[Chapter]:
    """Build the report chapters from an edition that contains the study outputs and their review tables."""
    builders = (
        _build_summary_chapter,
        _build_data_chapter,
        _build_time_chapter,
        _build_statistics_chapter,
        _build_models_chapter,
    )
    return run_concurrently(
        study.spark, [partial(builder, study) for builder in builders]
    )
