"""Models of individual genre tags.

Dirty text makes the tag vocabulary grow with the data, so tags stay distributed as rows. They are never collected to
the driver, and no tag-by-tag matrix is built.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    max_by,
    monotonically_increasing_id,
    posexplode,
    signum,
)

from starcast.functions.columns import double, row_hash
from starcast.functions.text import distinct_tags
from starcast.models.bias import DEFAULT_LAMBDA
from starcast.models.principal_components import principal_components
from starcast.models.ridge import solve_ridge
from starcast.operators.joins import (
    HotKeys,
    RepeatedLookups,
    fits_broadcast,
    salt_hot_keys,
    lookup,
)
from starcast.operators.profile import (
    encode_genres,
    rollup_averages,
    rated_movie_totals,
    rating_averages,
    rating_totals,
)
from starcast.sources.scratch import materialize, materialize_all


def fit_tag_weights(
    ratings: DataFrame,
    movies: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit each tag's offset from the mean rating by ridge regression, returning ``tag, n, weight``.

    Ratings with the same genre combination have the same tags, so each solver iteration reads only one row per
    combination and tag.
    """
    combinations = materialize(
        rollup_averages(
            rated_movie_totals(ratings, movies.select("movie_id", "genres")), "genres"
        )
    )
    (mu,) = combinations.selectExpr("sum(n * avg_rating) / sum(n)").first()
    target = col("n") * (col("avg_rating") - double(mu))
    indexed = combinations.withColumns(
        {"combination": monotonically_increasing_id(), "target": target}
    )
    combination_tags = materialize(
        indexed.select(
            "combination", "n", "target", explode(distinct_tags()).alias("slot")
        )
    )
    tags = materialize(
        combination_tags.groupBy("slot").agg(
            F.sum("n").alias("n"), F.sum("target").alias("target")
        )
    )

    with RepeatedLookups(combination_tags) as lookups:

        def multiply_by_gram_matrix(vector: DataFrame) -> DataFrame:
            term = col("n") * F.sum("gap").over(Window.partitionBy("combination"))
            return (
                lookups.lookup(vector, "slot")
                .withColumn("term", term)
                .groupBy("slot")
                .agg(F.sum("term").alias("term"))
            )

        return solve_ridge(
            tags, multiply_by_gram_matrix, lam, tolerance, max_iterations
        ).toDF("tag", "n", "weight")


def _tag_totals(ratings: DataFrame, movies: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate ratings into ``user_id, tag, n, total``. Only salted (hot) users can have multiple rows per tag.

    Ratings are partitioned by user first, so each task aggregates its own users and the sums need no further shuffle.
    """
    encoded_movies, combinations = encode_genres(movies)
    use_encoding = fits_broadcast(combinations)
    movie_lookup = encoded_movies if use_encoding else movies
    ratings, partition_keys = salt_hot_keys(
        ratings, "user_id", hot_keys.hashes("user_id")
    )
    enriched = lookup(
        ratings,
        movie_lookup,
        "movie_id",
        sized_like=movies,
        hot_keys=hot_keys,
        by_hash=True,
    )
    partitioned = enriched.hint("rebalance", *partition_keys)
    if use_encoding:
        partitioned = lookup(partitioned, combinations, "combination", null_safe=False)
    tagged = partitioned.withColumn("tag", explode(distinct_tags()))
    return rating_totals(tagged, *partition_keys, "tag").select(
        "user_id", "tag", "n", "total"
    )


def fit_taste_factors(
    ratings: DataFrame, movies: DataFrame, n_factors: int = 3
) -> DataFrame:
    """Run PCA on users' tag preferences, returning ``factor, tag, loading, variance_share``.

    A preference is the user's mean rating for a tag minus their overall mean, or 0 for a tag they never rated. Each
    factor's sign is chosen so that its largest absolute loading is positive. If preferences have zero variance, the
    directions are arbitrary and ``variance_share`` is null.
    """
    hot_keys = HotKeys(ratings, "movie_id", "user_id")
    totals = _tag_totals(
        ratings.select("user_id", "movie_id", "rating"),
        movies.select("movie_id", "genres"),
        hot_keys,
    )
    totals, users = materialize_all(totals, rating_averages(ratings, "user_id"))
    is_hot_user = row_hash("user_id").isin(hot_keys.hashes("user_id"))
    tag_means = totals.filter(~is_hot_user).selectExpr(
        "user_id", "tag", "n", "total / n AS avg_rating"
    )
    tag_means = tag_means.union(
        rollup_averages(totals.filter(is_hot_user), "user_id", "tag")
    )
    user_means = users.selectExpr("user_id", "avg_rating AS overall")
    joined = lookup(
        tag_means, user_means, "user_id", hot_keys=HotKeys(totals), by_hash=True
    )
    preferences = materialize(
        joined.selectExpr("user_id", "tag", "avg_rating - overall").toDF(
            "row", "column", "value"
        )
    )
    components, variance_shares = principal_components(
        preferences, users.count(), n_factors
    )

    loadings = components.select(
        col("column").alias("tag"), posexplode("loadings").alias("place", "loading")
    )
    signs = loadings.groupBy("place").agg(
        signum(max_by("loading", F.abs("loading"))).alias("sign")
    )
    return loadings.join(broadcast(signs), "place").select(
        (col("place") + 1).alias("factor"),
        "tag",
        (col("loading") * col("sign")).alias("loading"),
        array(*map(double, variance_shares))
        .cast("array<double>")[col("place")]
        .alias("variance_share"),
    )
