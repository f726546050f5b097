"""Synthetic rating datasets. All titles, ratings and malformed lines are test data."""

import random
from datetime import datetime, timedelta, timezone

SECONDS_PER_DAY = 86_400
START_TS = 820_454_400
GUEST_USER_ID = 2**40 + 1
LARGE_MOVIE_ID = 2**62

MOVIES = [
    (1, "Alpha Road (1995)", "Caper|Farce"),
    (2, "Guest, The (Other Name) (2006)", "Melodrama"),
    (3, '"Quoted" Tale: Part II (1988)', "Caper|Melodrama|Space-Opera"),
    (4, "Café Noir (1915)", "(unclassified)"),
    (5, "Alpha Road (1995)", "Caper|Epic"),
    (6, "Untitled", "Melodrama"),
    (7, None, None),
    (8, "", ""),
    (9, " Padded (2001) ", "caper| Farce"),
    (10, "Back\\slash,\ttab 🎞 (0042)", "Épopée|Farce|Farce"),
    (11, "Cafe\u0301 Noir (1915)", "|Ghost||"),
    (12, "1999", "Farce|Caper"),
    (13, "Wide digits (１９９９)", "Ｇhost"),
    (14, "\\N", "🎞|Ghost"),
    (15, "Never Rated (2009)", "Nature"),
    (LARGE_MOVIE_ID, "Long Number (1970)", "Epic"),
]

RATING_LINES = [
    "1::2::3.5::1000000000",
    "1::2::3.5::1000000000",
    " 007 :: 3 :: 05.0 :: 12 ",
    "999999999999999999::77::0.5::999999999999999999",
    "4::1::2.25::0",
    "",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1,2,3,4",
    "1:::2::3::4",
    "1::2::::4",
    "1::2::NaN::4",
    "1::2::4e0::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "-1::2::3::4",
    "1\t::2::3::4",
    "1::2::3::4\u2028",
    "１::2::3::4",
    "1234567890123456789::2::3::4",
    "1::2::0.25::4",
    "1::2::5.5::4",
    f"1::2::{'9' * 400}::4",
]

# Parsed values of the first five RATING_LINES; the remaining lines are invalid.
VALID_RATINGS = [
    *[(1, 2, 3.5, 10**9)] * 2,
    (7, 3, 5.0, 12),
    (10**18 - 1, 77, 0.5, 10**18 - 1),
    (4, 1, 2.25, 0),
]

MOVIE_LINES = [
    "1::Alpha Road (1995)::Caper|Farce",
    '2::"Quoted (2006)::Melodrama',
    "2::Twice Listed (2006)::Ghost",
    " 03 ::Reel 2:: The Return (1988)::Epic",
    "4:::Colon First (1915)::",
    "5",
    "6::No Genres (19x5)",
    "",
    "m7::Bad Number (2001)::Farce",
    "movie::title::genres",
]


def _generate_rating(
    rng: random.Random,
    user_ids: list[int],
    movie_ids: list[int],
    day_offsets: list[int],
) -> tuple:
    user_id = GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice(user_ids)
    movie_id = rng.choice(movie_ids)
    rating = min(10, max(1, round(rng.gauss(5 + movie_id % 4 + user_id % 3, 2)))) / 2
    ts = (
        START_TS
        + rng.choice(day_offsets) * SECONDS_PER_DAY
        + rng.choice(
            [
                0,
                SECONDS_PER_DAY // 2 - 1,
                SECONDS_PER_DAY // 2,
                rng.randrange(SECONDS_PER_DAY),
            ]
        )
    )
    return (
        user_id,
        movie_id,
        None if rng.random() < 0.04 else rating,
        None if rng.random() < 0.04 else ts,
    )


def make_edge_case_dataset() -> dict[str, list[tuple]]:
    """Build a dataset with nulls, duplicates, large IDs, a hot user, unknown keys and days on and beyond bin boundaries."""
    rng = random.Random(7)
    user_ids = list(range(1, 25))
    day_offsets = [
        0,
        1,
        70,
        71,
        140,
        141,
        700,
        1500,
        2556,
        2557,
        3300,
        4100,
        5180,
        5181,
        5400,
    ]
    movie_ids = [movie_id for movie_id, _, _ in MOVIES if movie_id != 15] + [404]
    ratings = [
        _generate_rating(rng, user_ids, movie_ids, day_offsets) for _ in range(700)
    ]
    ratings += [(3, 1, 4.0, START_TS)] * 40 + rng.sample(ratings, 30)
    ratings += [
        (50, rng.choice(movie_ids), 5.0, START_TS + 700 * SECONDS_PER_DAY + second)
        for second in range(100)
    ]
    ratings += [
        (51, rng.choice(movie_ids), None if second < 2 else 5.0, START_TS + second)
        for second in range(101)
    ]
    ratings += [(52, 405, None, START_TS), (53, 406, 2.0, None), (54, 407, 1.0, 2**32)]

    probe_ratings = [
        _generate_rating(
            rng,
            [*user_ids, 52, 53, 99],
            [*movie_ids, 15, 405, 406],
            [*day_offsets, -3, 900, 6000],
        )
        for _ in range(200)
    ]
    probe_ratings += probe_ratings[:10]

    first_received_at = datetime(2009, 6, 1, 22, tzinfo=timezone.utc)
    events = [
        _generate_rating(rng, [*user_ids, 98], [*movie_ids, 15], [*day_offsets, 5500])
        for _ in range(150)
    ]
    events += [(3, 1, 1.0, START_TS), (54, 407, 3.0, 2**32), (54, 407, 0.5, 2**32)]
    feed = [
        (event_id, *event, first_received_at + timedelta(minutes=30 * event_id))
        for event_id, event in enumerate(events)
    ]
    feed += rng.sample(feed, 25)
    return {
        "ratings": ratings,
        "probe_ratings": probe_ratings,
        "movies": MOVIES,
        "rating_feed": feed,
        "rating_lines": list(enumerate(RATING_LINES)),
        "movie_lines": list(enumerate(MOVIE_LINES)),
    }


def make_constant_dataset() -> dict[str, list[tuple]]:
    """Build a zero-variance dataset with a single rating repeated three times."""
    rating = (1, 1, 3.5, START_TS)
    return {
        "ratings": [rating] * 3,
        "probe_ratings": [rating],
        "movies": MOVIES[:1],
        "rating_feed": [(1, *rating, datetime(2009, 6, 1, tzinfo=timezone.utc))],
    }
