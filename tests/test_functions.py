"""Edge case tests for column expressions."""

from datetime import datetime, timezone

import pytest

from starcast.functions import text, time
from starcast.functions.columns import clip_to_rating_scale, row_hash
from starcast.sources.tables import create_local_df
from tests.helpers import collect_tuples


def evaluate(spark, expression, values, data_type):
    df = create_local_df(spark, [[value] for value in values], f"x {data_type}")
    return [value for (value,) in collect_tuples(df.select(expression))]


def test_nearest_epoch_day_rounds_noon_up(spark):
    timestamps = [0, 43_199, 43_200, 86_400, -43_200, -43_201, 10**18 - 1, None]
    assert evaluate(spark, time.nearest_epoch_day("x"), timestamps, "bigint") == [
        0,
        0,
        1,
        1,
        0,
        -1,
        11_574_074_074_074,
        None,
    ]


def test_calendar_fields_are_in_utc(spark):
    timestamps = [0, -1, 951_782_399, 951_868_799, 1_041_379_199, 1_041_379_200, 2**32]
    datetimes = [datetime.fromtimestamp(ts, timezone.utc) for ts in timestamps]
    df = create_local_df(spark, [[ts] for ts in timestamps], "ts bigint")
    expected = [
        (dt.year, dt.month, dt.day, dt.isoweekday() % 7 + 1, dt.hour)
        for dt in datetimes
    ]
    assert (
        collect_tuples(df.select(*map(time.calendar_field, time.CALENDAR_FIELDS)))
        == expected
    )


@pytest.mark.parametrize(("max_bins", "beyond"), [(74, None), (None, 75)])
def test_time_bins_are_right_closed(spark, max_bins, beyond):
    days = [99, 100, 170, 171, 240, 241, 5_280, 5_281, None]
    bins = evaluate(spark, time.time_bin("x", 100, max_bins=max_bins), days, "bigint")
    assert bins == [None, 1, 1, 2, 2, 3, 74, beyond, None]


def test_half_star_era_starts_in_2003(spark):
    timestamps = [1_041_379_199, 1_041_379_200, None]
    assert evaluate(spark, time.rating_era("x"), timestamps, "bigint") == [
        "whole",
        "half",
        None,
    ]


def test_release_year(spark):
    year_by_title = {"A (1995)": 1995, "🎞0042🎞": 42}
    year_by_title |= dict.fromkeys(["A (1995) ", "1995", "(１９９５)", "(-995)", None])
    assert evaluate(spark, text.release_year("x"), year_by_title, "string") == list(
        year_by_title.values()
    )


def test_tags_are_not_trimmed_or_case_normalized(spark):
    genre_strings = ["A|b| A|A", "", "|A|", None]
    assert evaluate(spark, text.tag_count("x"), genre_strings, "string") == [
        4,
        1,
        3,
        None,
    ]
    assert evaluate(spark, text.first_tag("x"), genre_strings, "string") == [
        "A",
        "",
        "",
        None,
    ]
    assert evaluate(spark, text.distinct_tags("x"), genre_strings, "string") == [
        ["A", "b", " A"],
        [],
        ["A"],
        [],
    ]


def test_predictions_are_clipped_to_rating_scale(spark):
    df = create_local_df(spark, [[-1.0], [3.2], [7.0], [None]], "x double")
    assert collect_tuples(df.select(clip_to_rating_scale(df.x))) == [
        (0.5,),
        (3.2,),
        (5.0,),
        (2.75,),
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = create_local_df(spark, [(1, None), (None, 1), (None, None)], "a int, b int")
    assert len(set(collect_tuples(df.select(row_hash("a", "b"))))) == 3
