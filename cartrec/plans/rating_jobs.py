"""Rating-line jobs: parsing, checks and ALS recommenders.

Training is eager (Spark ML fits the model when asked); everything after it
is a lazy DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.operators import recommend as rec
from cartrec.operators.reports import rating_pair_repeats
from cartrec.session import new_work_dir
from cartrec.sources.files import RATING_SEPARATOR, parse_ratings, read_lines, split_lines
from cartrec.sources.tables import read_table


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def ratings(spark: SparkSession, data_dir: str, sep: str = RATING_SEPARATOR) -> DataFrame:
    """Typed ratings from the raw lines."""
    return parse_ratings(rating_lines(spark, data_dir), sep)


# Ratings in DuckDB: the first three fields of each line.
_PARSED = """
SELECT CAST(string_split(line, '::')[1] AS INTEGER) AS "user", CAST(string_split(line, '::')[2] AS INTEGER) AS item,
       CAST(string_split(line, '::')[3] AS DOUBLE) AS rating
FROM rating_lines
"""

RATINGS_PARSE_SQL = _PARSED


def ratings_parse_job(spark: SparkSession, data_dir: str, sep: str = RATING_SEPARATOR) -> DataFrame:
    """Typed (user, item, rating) rows, one per line; a malformed line fails
    the job."""
    return ratings(spark, data_dir, sep)


RATING_LINE_SPLIT_SQL = "SELECT line, string_split(line, '::') AS fields FROM rating_lines"


def rating_line_split_job(spark: SparkSession, data_dir: str, sep: str = RATING_SEPARATOR) -> DataFrame:
    """Each raw line with its fields split on the literal separator."""
    return split_lines(rating_lines(spark, data_dir), sep)


RATING_PAIR_REPEATS_SQL = f"""
SELECT "user", item, count(*) AS lines, count(DISTINCT rating) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ({_PARSED}) r GROUP BY "user", item HAVING count(*) >= 2
"""


def rating_pair_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item) pairs rated on two or more lines."""
    return rating_pair_repeats(ratings(spark, data_dir))


def _training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    # ALS caches its own rating blocks, so the parsed lines are not kept.
    return ratings(spark, data_dir)


def als_explicit_fit_job(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 2, blocks: int | None = None, seed: int = 42) -> DataFrame:
    """Explicit ALS factors, one row per user and per item."""
    return rec.factor_tables(rec.als_explicit(_training_ratings(spark, data_dir), rank, iterations, 0.01, blocks, seed))


def als_implicit_fit_job(
    spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 10, alpha: float = 1.0, blocks: int | None = None, seed: int = 42
) -> DataFrame:
    """Implicit ALS factors, one row per user and per item."""
    model = rec.als_implicit(_training_ratings(spark, data_dir), rank, iterations, 0.01, alpha, blocks, seed)
    return rec.factor_tables(model)


def explicit_als_train_evaluate_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None, blocks: int | None = None
) -> DataFrame:
    """Train an explicit model, save it to a new path, and measure its mean
    squared error on the training lines, each line once, with predictions
    from the saved vectors."""
    model_path = model_path or new_work_dir(spark, "als_explicit_model")
    return rec.train_and_evaluate(_training_ratings(spark, data_dir), model_path, blocks=blocks)


def rating_pair_scores_job(spark: SparkSession, data_dir: str, extra_pairs: DataFrame | None = None) -> DataFrame:
    """Predictions for every distinct observed pair (plus optional extra
    pairs) whose user and item both have vectors."""
    train = _training_ratings(spark, data_dir)
    model = rec.als_explicit(train)
    pairs = train.select("user", "item")
    if extra_pairs is not None:
        pairs = pairs.unionByName(extra_pairs.select("user", "item"))
    scores = rec.model_scores(model, pairs)
    return scores.select("user", "item", F.col("prediction").cast("float").alias("prediction"))


def observed_predicted_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating line with its pair's prediction."""
    train = _training_ratings(spark, data_dir)
    model = rec.als_explicit(train)
    paired = rec.score_lines(train, model.userFactors, model.itemFactors, model.rank)
    return paired.withColumn("prediction", F.col("prediction").cast("float"))


def als_rank_sweep_job(
    spark: SparkSession,
    data_dir: str,
    ranks: tuple[int, ...] = (5, 10, 20),
    regs: tuple[float, ...] = (0.01, 0.1),
    parallelism: int = 6,
    blocks: int | None = None,
) -> DataFrame:
    """Training error of explicit models over a grid of ranks and
    regularisation values; up to ``parallelism`` settings are trained and
    evaluated at once."""
    train = _training_ratings(spark, data_dir).persist()

    def evaluate(setting: tuple[int, float]) -> tuple[int, float, float]:
        rank, reg = setting
        model = rec.als_explicit(train, rank=rank, reg=reg, blocks=blocks)
        return rank, float(reg), rec.training_error(model.userFactors, model.itemFactors, train, model.rank).first().mse

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(evaluate, [(r, g) for r in ranks for g in regs]))
    finally:
        train.unpersist()
    return spark.createDataFrame(results, "rank int, reg double, mse double")


TEST_CUTOFF = 1754006400  # 2025-08-01, in epoch seconds


def als_model_selection_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = TEST_CUTOFF,
    ranks: tuple[int, ...] = (5, 10, 20),
    regs: tuple[float, ...] = (0.01, 0.1),
    model_path: str | None = None,
    parallelism: int = 6,
    blocks: int | None = None,
) -> DataFrame:
    """Choose rank and regularisation by the error on ratings from ``cutoff``
    on, which no compared model has seen; lines without a time are trained on.
    The chosen setting is trained again on all lines and saved to
    ``model_path``, which must be new.  Returns one row per setting."""
    lines = rating_lines(spark, data_dir)
    time = F.get(F.split("line", RATING_SEPARATOR), 3).try_cast("bigint")
    later = F.coalesce(time >= cutoff, F.lit(False))
    train = parse_ratings(lines.where(~later)).persist()
    test = parse_ratings(lines.where(later)).persist()

    def evaluate(setting: tuple[int, float]) -> tuple:
        rank, reg = setting
        model = rec.als_explicit(train, rank=rank, reg=reg, blocks=blocks)
        scored = rec.score_lines(test, model.userFactors, model.itemFactors, model.rank)
        error = F.col("rating") - F.col("prediction")
        return rank, float(reg), *scored.agg(F.count("*"), F.avg(error * error)).first()

    try:
        sizes = train.count(), test.count()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = sorted(pool.map(evaluate, [(r, g) for r in ranks for g in regs]))
    finally:
        train.unpersist()
        test.unpersist()
    rank, reg, *_ = min(results, key=lambda r: (r[3] is None, r[3] or 0.0, r[0], r[1]))
    final = rec.als_explicit(parse_ratings(lines), rank=rank, reg=reg, blocks=blocks)
    rec.save_model(final, model_path or new_work_dir(spark, "chosen_model"))
    rows = [(r, g, *sizes, n, mse, (r, g) == (rank, reg)) for r, g, n, mse in results]
    return spark.createDataFrame(
        rows, "rank int, reg double, train_lines bigint, test_lines bigint, scored_lines bigint, mse double, chosen boolean"
    )


def factor_tables_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write an implicit model's factors as ``id,[f1, ...]`` lines to
    ``userFeatures/`` and ``productFeatures/`` and read them back."""
    model = rec.als_implicit(_training_ratings(spark, data_dir))
    out_dir = out_dir or new_work_dir(spark, "factors")
    users_path, items_path = rec.export_factors(model, out_dir)
    return (
        read_lines(spark, users_path)
        .select(F.lit("user").alias("side"), "line")
        .unionByName(read_lines(spark, items_path).select(F.lit("item").alias("side"), "line"))
    )


def model_save_load_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save an explicit model to a new path, load it back and return the
    loaded factors."""
    model = rec.als_explicit(_training_ratings(spark, data_dir))
    loaded = rec.model_round_trip(model, path or new_work_dir(spark, "als_model"))
    return rec.factor_tables(loaded)


def implicit_als_recommend_job(
    spark: SparkSession,
    data_dir: str,
    users: list[int] | None = None,
    n: int = 10,
    blocks: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Train an implicit model, export its factors, and return the ``n``
    best items for the chosen users (default: the most active user)."""
    train = _training_ratings(spark, data_dir)
    chosen = (
        rec.most_active_user(train)
        if users is None
        else spark.createDataFrame([(int(u),) for u in users], "user int")
    )
    return rec.train_and_recommend(train, chosen, n, out_dir or new_work_dir(spark, "factors"), blocks=blocks)


def recommend_all_users_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best items for every user of an implicit model."""
    model = rec.als_implicit(_training_ratings(spark, data_dir))
    return rec.recommend_all(model, n).select("user", "item", "score", "rank")
