"""Alternating least squares recommenders on explicit and implicit ratings.

Training is Spark ML's blocked ALS: ratings are hash-partitioned into user
and item blocks and every half-iteration shuffles factor blocks only, so no
task holds more than one block.  Regularisation is scaled by each id's
number of ratings (ALS-WR, Zhou et al. 2008); the implicit variant treats a
positive rating r as preference 1 with confidence 1 + alpha * r (Hu, Koren
and Volinsky 2008).

Scoring works on plain factor tables ``(id, features)`` with built-in array
functions, so it applies equally to a model just trained and to factors
read back from storage.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartrec.functions.columns import format_factors
from cartrec.session import join_dimension, new_work_dir, write_and_reread

# Row bound under which a factor table is broadcast to the scoring join.
FACTOR_BROADCAST_ROWS = 500_000

# Ratings that one pair of a user and an item block should hold at most.
BLOCK_RATINGS = 2_000_000

# Spare candidates asked of the blocked top-n search, so that ties at the
# cut can be broken by the smaller item id; lists are widened further only
# for users whose tie group runs past them.
TIE_SLACK = 5


def _als(
    rank: int, iterations: int, reg: float, implicit: bool, alpha: float, blocks: int, seed: int
) -> ALS:
    return ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=implicit,
        alpha=alpha,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=seed,
        coldStartStrategy="drop",
    )


def _blocks(ratings: DataFrame) -> int:
    """Blocks of factors to train in: ten, and more only where a pair of user
    and item blocks would hold over ``BLOCK_RATINGS`` ratings.  The number
    depends on the ratings alone, so factors repeat on any cluster."""
    return max(10, math.ceil(math.sqrt(ratings.count() / BLOCK_RATINGS)))


def als_explicit(
    ratings: DataFrame, rank: int = 10, iterations: int = 2, reg: float = 0.01, blocks: int | None = None, seed: int = 42
) -> ALSModel:
    """Factorise observed ratings; every rating line counts, repeats too."""
    return _als(rank, iterations, reg, False, 1.0, blocks or _blocks(ratings), seed).fit(ratings)


def als_implicit(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 10,
    reg: float = 0.01,
    alpha: float = 1.0,
    blocks: int | None = None,
    seed: int = 42,
) -> ALSModel:
    """Factorise ratings read as confidence-weighted preferences."""
    return _als(rank, iterations, reg, True, alpha, blocks or _blocks(ratings), seed).fit(ratings)


def factor_tables(model: ALSModel) -> DataFrame:
    """User and item vectors as ``(side, id, features)``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def dot(a: Column | str, b: Column | str, size: int | None = None) -> Column:
    """Dot product of two float arrays, summed in double precision.

    With the vector length known (the model's rank) the sum is written out
    term by term, which stays inside whole-stage code generation; otherwise
    it folds over the zipped arrays.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    if size:
        terms = [F.get(a, i).cast("double") * F.get(b, i).cast("double") for i in range(size)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return F.when(F.size(a) == size, total).otherwise(F.raise_error(F.lit("factor vector of unexpected length")))
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def score_pairs(
    user_factors: DataFrame, item_factors: DataFrame, pairs: DataFrame, rank: int | None = None
) -> DataFrame:
    """``prediction`` (double) for each distinct (user, item) pair whose user
    and item both have vectors; other pairs drop out."""
    distinct = pairs.select("user", "item").distinct()
    scored = _with_factors(distinct, user_factors, item_factors)
    return scored.select("user", "item", dot("uf", "vf", rank).alias("prediction"))


def model_scores(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Scores of distinct observed pairs from a model's factors."""
    return score_pairs(model.userFactors, model.itemFactors, pairs, model.rank)


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each rating line with the prediction of its (user, item) pair; a pair
    rated k times gives k rows."""
    return ratings.join(predictions, ["user", "item"], "inner").select("user", "item", "rating", "prediction")


def mean_squared_error(scored: DataFrame) -> DataFrame:
    """Mean of (rating - prediction) squared, one row."""
    err = F.col("rating") - F.col("prediction")
    return scored.agg(F.avg(err * err).alias("mse"))


def pair_stats(ratings: DataFrame) -> DataFrame:
    """Per (user, item): number of lines, sum of ratings and sum of squared
    ratings; combined map-side, so repeated pairs cost nothing extra."""
    r = F.col("rating")
    return ratings.groupBy("user", "item").agg(
        F.count("*").alias("n"), F.sum(r).alias("s1"), F.sum(r * r).alias("s2")
    )


def _with_factors(df: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    users = user_factors.select(F.col("id").alias("user"), F.col("features").alias("uf"))
    items = item_factors.select(F.col("id").alias("item"), F.col("features").alias("vf"))
    with_users = join_dimension(df, users, ["user"], max_rows=FACTOR_BROADCAST_ROWS)
    return join_dimension(with_users, items, ["item"], max_rows=FACTOR_BROADCAST_ROWS)


def training_error(
    user_factors: DataFrame, item_factors: DataFrame, ratings: DataFrame, rank: int | None = None
) -> DataFrame:
    """Mean squared error over all rating lines, each line counted once and
    each distinct pair scored once: per pair, the sum of (r - p)^2 over its
    lines is s2 - 2 p s1 + n p^2."""
    scored = _with_factors(pair_stats(ratings), user_factors, item_factors).withColumn("p", dot("uf", "vf", rank))
    p = F.col("p")
    sq = F.col("s2") - 2 * p * F.col("s1") + F.col("n") * p * p
    return scored.agg((F.sum(sq) / F.sum("n")).alias("mse"))


def score_lines(
    ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, rank: int | None = None
) -> DataFrame:
    """Each rating line with the dot product of its user and item vectors;
    lines with an unknown id drop out."""
    joined = _with_factors(ratings, user_factors, item_factors)
    return joined.select("user", "item", "rating", dot("uf", "vf", rank).alias("prediction"))


def _ranked(recs: DataFrame, n: int) -> DataFrame:
    flat = recs.select("user", F.explode("recommendations").alias("r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").alias("score")
    )
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    return flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _exact_top_n(model: ALSModel, first: DataFrame, n: int) -> DataFrame:
    """Top ``n`` per user with ties at the cut broken by the smaller item.

    Spark ML's blocked top-k breaks ties arbitrarily, so it is asked for a
    few spare candidates.  Where a user's last candidate still scores the
    same as the n-th (a tie group may run past the list), that user's list
    is asked again, four times longer, until the tie group fits or every
    item is listed; only those users are recomputed.  Candidate lists are
    stored once in the work folder, so the blocked search is not repeated.
    """
    spark = first.sparkSession
    k = n + TIE_SLACK
    recs = write_and_reread(first, new_work_dir(spark, "top_k"))
    n_items = model.itemFactors.count()
    while k < n_items:
        cut = F.try_element_at("recommendations", F.lit(n)).rating
        last = F.try_element_at("recommendations", F.lit(k)).rating
        open_users = recs.where((F.size("recommendations") >= k) & (cut == last)).select("user")
        if open_users.limit(1).count() == 0:
            break
        k *= 4
        wider = model.recommendForUserSubset(open_users, k)
        recs = write_and_reread(
            recs.join(open_users, "user", "left_anti").unionByName(wider), new_work_dir(spark, "top_k")
        )
    return _ranked(recs, n)


def recommend_top_n(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring items for each given user, best first, ties to
    the smaller item; items the user rated are included, unknown users give
    no rows."""
    chosen = users.select(F.col("user")).distinct()
    return _exact_top_n(model, model.recommendForUserSubset(chosen, n + TIE_SLACK), n)


def recommend_all(model: ALSModel, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring items for every user of the model."""
    return _exact_top_n(model, model.recommendForAllUsers(n + TIE_SLACK), n)


def most_active_user(ratings: DataFrame) -> DataFrame:
    """The user with most rating lines, ties to the smaller id."""
    return ratings.groupBy("user").count().orderBy(F.col("count").desc(), F.col("user").asc()).limit(1).select("user")


def factor_lines(model: ALSModel) -> DataFrame:
    """``(side, line)`` with each vector written as ``id,[f1, f2, ...]``."""
    return factor_tables(model).select("side", format_factors("id", "features").alias("line"))


def export_factors(model: ALSModel, out_dir: str) -> tuple[str, str]:
    """Write user vectors to ``userFeatures/`` and item vectors to
    ``productFeatures/`` below ``out_dir``, as text lines; both folders must
    be new."""
    users_path = f"{out_dir.rstrip('/')}/userFeatures"
    items_path = f"{out_dir.rstrip('/')}/productFeatures"
    model.userFactors.select(format_factors("id", "features").alias("value")).write.mode("errorifexists").text(users_path)
    model.itemFactors.select(format_factors("id", "features").alias("value")).write.mode("errorifexists").text(items_path)
    return users_path, items_path


def save_model(model: ALSModel, path: str) -> None:
    """Save a model; an existing path is an error and is left unchanged."""
    model.save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def model_round_trip(model: ALSModel, path: str) -> ALSModel:
    """Save a model to a new path and load it back."""
    save_model(model, path)
    return load_model(path)


def train_and_evaluate(ratings: DataFrame, model_path: str, **als_params) -> DataFrame:
    """Train an explicit model, save it to ``model_path`` (which must be
    new), and return its training error computed from the saved vectors."""
    saved = model_round_trip(als_explicit(ratings, **als_params), model_path)
    return training_error(saved.userFactors, saved.itemFactors, ratings, saved.rank)


def train_and_recommend(
    ratings: DataFrame, users: DataFrame, n: int = 10, out_dir: str | None = None, **als_params
) -> DataFrame:
    """Train an implicit model, export its factors below ``out_dir`` when
    given, and return the ``n`` best items for each of ``users``."""
    model = als_implicit(ratings, **als_params)
    if out_dir is not None:
        export_factors(model, out_dir)
    return recommend_top_n(model, users, n).select("user", "item", "score", "rank")
