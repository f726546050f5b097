"""DuckDB SQL fragments shared by the ``*_sql`` modules. They are deliberately simple and operate on row-level data."""

RATED_ROWS = "(SELECT * FROM ratings WHERE rating IS NOT NULL)"
RATED_PROBE_ROWS = "(SELECT * FROM probe_ratings WHERE rating IS NOT NULL)"

KNOWN_PROBE_ROWS = f"""(
SELECT * FROM {RATED_PROBE_ROWS}
WHERE user_id IN (SELECT user_id FROM {RATED_ROWS}) AND movie_id IN (SELECT movie_id FROM {RATED_ROWS})
)"""

RELEASE_YEAR = r"try_cast(regexp_extract(title, '(?s)([0-9]{4}).$', 1) AS INT)"
N_TAGS = "(length(genres) - length(replace(genres, '|', '')) + 1)::INT"

MOVIE_TAGS = """(
SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS tag FROM movies) WHERE tag != ''
)"""


def complete_rows_sql(table: str = "ratings") -> str:
    """Select rows with a non-null rating and timestamp, adding movie metadata, calendar fields and ``epoch_day``."""
    return f"""(
SELECT * EXCLUDE (moment), year(moment)::INT AS year, month(moment)::INT AS month, day(moment)::INT AS mday,
       (dayofweek(moment) + 1)::INT AS wday, hour(moment)::INT AS hour, (ts + 43200) // 86400 AS epoch_day
FROM (SELECT *, make_timestamp(ts * 1000000) AS moment FROM {table} WHERE rating IS NOT NULL AND ts IS NOT NULL)
LEFT JOIN movies USING (movie_id)
)"""


COMPLETE_ROWS = complete_rows_sql()


def epoch_day_to_date_sql(epoch_day: str) -> str:
    """Build an expression that converts days since the Unix epoch to a date."""
    return f"(DATE '1970-01-01' + ({epoch_day})::INT)"


def time_bin_sql(first_day: str = "min(epoch_day) OVER ()") -> str:
    """Build an expression that assigns ``epoch_day`` to a ten-week bin."""
    offset = f"(epoch_day - {first_day})"
    return (
        f"(CASE WHEN {offset} <= 5180 THEN greatest(1, ceil({offset} / 70)) END)::INT"
    )


def model_keys_sql(relation: str = COMPLETE_ROWS) -> str:
    """Build a subquery that adds the ``bin``, ``day_count`` and ``z`` columns to complete rows."""
    return f"""(
SELECT *, {time_bin_sql()} AS bin, count(*) OVER (PARTITION BY user_id, epoch_day) AS day_count,
       (rating - avg(rating) OVER ()) / nullif(stddev_samp(rating) OVER (), 0) AS z
FROM {relation}
)"""


FIVE_EFFECTS = {
    "movie": "movie_id",
    "bin": "bin",
    "user": "user_id",
    "frequency": "day_count",
    "genres": "genres",
}
TWO_EFFECTS = {"movie": "movie_id", "user": "user_id"}

CENTERED_RATING = "rating - avg(rating) OVER ()"


def fit_effects_ctes(
    relation: str,
    target: str,
    lam: float | str,
    effects: dict[str, str],
    model: str = "fit",
) -> str:
    """Build CTEs that fit the effects sequentially; each ``<model>_<effect>`` has columns ``level, n, value``."""
    ctes = [f"{model}_0 AS (SELECT *, {target} AS residual FROM {relation})"]
    for step, (name, key) in enumerate(effects.items()):
        ctes += [
            f"""{model}_{name} AS (
SELECT {key} AS level, count(*) AS n, sum(residual) / (count(*) + {lam}) AS value FROM {model}_{step} GROUP BY 1)""",
            f"""{model}_{step + 1} AS (
SELECT r.* REPLACE (residual - e.value AS residual)
FROM {model}_{step} r JOIN {model}_{name} e ON r.{key} IS NOT DISTINCT FROM e.level)""",
        ]
    return ",\n".join(ctes)


def levels(names: list[str], model: str = "fit") -> str:
    """Build a query that unions the named effects from ``fit_effects_ctes`` as ``effect, level, n, value``."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS effect, level::VARCHAR AS level, n, value FROM {model}_{name}"
        for name in names
    )


def with_effects(relation: str, effects: dict[str, str], model: str = "fit") -> str:
    """Build a subquery that adds an ``<effect>_effect`` column for each effect from ``fit_effects_ctes``."""
    effect_columns = ", ".join(
        f"{model}_{name}.value AS {name}_effect" for name in effects
    )
    joins = "\n".join(
        f"LEFT JOIN {model}_{name} ON r.{key} IS NOT DISTINCT FROM {model}_{name}.level"
        for name, key in effects.items()
    )
    return f"(SELECT r.*, {effect_columns} FROM {relation} r {joins})"


def histogram_sql(query: str, group_col: str, bins: int, bin_col: str = "bin") -> str:
    """Build a query for the histogram of ``x`` per ``group_col``."""
    return f"""
WITH points AS ({query}),
widths AS (SELECT {group_col}, min(x) AS lowest,
                  CASE WHEN max(x) - min(x) > 1e-12 THEN (max(x) - min(x)) / {bins - 1} ELSE 0 END AS w
           FROM points WHERE x IS NOT NULL GROUP BY 1),
axes AS (SELECT *, CASE WHEN w = 0 THEN lowest ELSE w / 2 + floor((lowest - w / 2) / w) * w END AS origin FROM widths),
placed AS (SELECT {group_col}, CASE WHEN w = 0 THEN 1 ELSE greatest(1, ceil((x - origin) / w - 1e-8)) END AS place, x
           FROM points JOIN axes USING ({group_col})),
edges AS (SELECT *, unnest(generate_series(1, CASE WHEN w = 0 THEN 1 ELSE {bins} END)) AS place FROM axes)
SELECT {group_col}, place::INT AS {bin_col}, origin + (place - 1) * w AS lower, origin + place * w AS upper, count(x) AS n
FROM edges LEFT JOIN placed USING ({group_col}, place) GROUP BY ALL
"""


def heatmap_sql(query: str, bins: int, discrete_x: bool = False) -> str:
    """Build a query for the 2D histogram of ``x`` and ``y`` per ``panel``."""

    def axis_bins_sql(axis: str) -> str:
        if axis == "x" and discrete_x:
            return "(x - min(x) OVER p + 1)::INT AS x_bin, x::DOUBLE - 0.5 AS x_lower, x::DOUBLE + 0.5 AS x_upper"
        min_value = f"(min({axis}::DOUBLE) OVER p)"
        width = f"nullif((max({axis}::DOUBLE) OVER p - {min_value}) / {bins}, 0)"
        origin = f"(floor({min_value} / {width}) * {width})"
        bin_index = f"greatest(1, ceil(({axis} - {origin}) / {width} - 1e-8))"
        return f"""{bin_index}::INT AS {axis}_bin,
coalesce({origin} + ({bin_index} - 1) * {width}, {min_value}) AS {axis}_lower,
coalesce({origin} + {bin_index} * {width}, {min_value}) AS {axis}_upper"""

    return f"""
SELECT panel, x_bin, y_bin, x_lower, x_upper, y_lower, y_upper, count(*) AS n
FROM (SELECT panel, {axis_bins_sql("x")}, {axis_bins_sql("y")} FROM ({query}) WINDOW p AS (PARTITION BY panel)) GROUP BY ALL
"""
