"""What accounts' carts say about products: products carted together, and
recommendations from a factor model of accounts and products."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrec.functions.columns import format_factors
from cartrec.operators.history import filter_known_user
from cartrec.operators.recommend import als_implicit, recommend_all
from cartrec.session import join_dimension, new_work_dir, write_and_reread

# Products of one account that are paired with as many others in one task.
PAIR_BLOCK = 1_000

# Ids that one task numbers.
ID_BLOCK = 100_000


def carted_together(facts: DataFrame, n: int = 10, block: int = PAIR_BLOCK) -> DataFrame:
    """For every product the ``n`` products that most accounts added to the
    cart as well, with the number of those accounts.

    An account's products are dealt into blocks and pairs are made block by
    block, so an account with very many products is spread over many tasks.
    Each unordered pair is counted once and then listed under both products.
    """
    carts = filter_known_user(facts).select(F.col("user_log_acct").alias("uid"), "product_skn").distinct()
    sizes = carts.groupBy("uid").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")).where("parts > 1")
    dealt = carts.join(sizes, "uid", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("product_skn"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("uid", F.col("product_skn").alias("a"), F.col("part").alias("i"), every.alias("j"))
    right = dealt.select("uid", F.col("product_skn").alias("b"), every.alias("i"), F.col("part").alias("j"))
    pairs = left.join(right, ["uid", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("accounts"))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product_skn"), F.col("b").alias("also_skn"), "accounts"),
        F.struct(F.col("b").alias("product_skn"), F.col("a").alias("also_skn"), "accounts"),
    )))
    order = Window.partitionBy("product_skn").orderBy(F.desc("accounts"), "also_skn")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("product_skn", "rank", "also_skn", "accounts")


def dense_ids(df: DataFrame, key: str) -> DataFrame:
    """A dictionary (``key``, ``id``) that gives the distinct non-NULL values
    the 32-bit numbers 0, 1, 2 and so on.

    Values are dealt into blocks, numbered within them, and shifted by the
    sizes of the blocks before, so no task sees them all and a rerun gives the
    same numbers.
    """
    values = write_and_reread(df.select(key).where(F.col(key).isNotNull()).distinct(), new_work_dir(df.sparkSession, "distinct_ids"))
    total = values.count()
    if total >= 1 << 31:
        raise ValueError(f"{total} distinct values of {key} do not fit 32-bit ids")
    dealt = values.withColumn("block", F.pmod(F.xxhash64(key), F.lit(-(-total // ID_BLOCK) or 1)))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("block").count().select("block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("block").orderBy(key)) - 1
    return join_dimension(dealt.withColumn("place", place), starts, ["block"]).select(key, (F.col("start") + F.col("place")).cast("int").alias("id"))


def cart_strengths(facts: DataFrame) -> DataFrame:
    """(uid, product_skn, rating): on how many days each account added each
    product to the cart."""
    days = filter_known_user(facts).select(F.col("user_log_acct").alias("uid"), "product_skn", "date_id").distinct()
    return days.groupBy("uid", "product_skn").agg(F.count("*").cast("double").alias("rating"))


def fit_carts(facts: DataFrame, **als_params) -> tuple[ALSModel, DataFrame]:
    """An implicit-feedback model of accounts and products, and the dictionary
    (uid, id) of its account numbers."""
    spark = facts.sparkSession
    accounts = write_and_reread(dense_ids(facts.select(F.col("user_log_acct").alias("uid")), "uid"), new_work_dir(spark, "account_ids"))
    ratings = cart_strengths(facts).join(accounts, "uid").select(F.col("id").alias("user"), F.col("product_skn").alias("item"), "rating")
    return als_implicit(ratings, **als_params), accounts


def export_cart_factors(model: ALSModel, accounts: DataFrame, out_dir: str) -> None:
    """Write account vectors to ``userFeatures/`` and product vectors to
    ``productFeatures/`` as ``id,[f1, ...]`` lines under their original ids."""
    users = model.userFactors.join(accounts, "id").select(format_factors("uid", "features").alias("value"))
    users.write.mode("errorifexists").text(f"{out_dir}/userFeatures")
    model.itemFactors.select(format_factors("id", "features").alias("value")).write.mode("errorifexists").text(f"{out_dir}/productFeatures")


def recommend_for_accounts(model: ALSModel, accounts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products of highest score for every account, best first, ties
    to the smaller product; products already carted stay listed."""
    found = recommend_all(model, n).withColumnRenamed("user", "id").join(accounts, "id")
    return found.select("uid", F.col("item").alias("product_skn"), F.col("score").cast("float").alias("score"), "rank")


def recommendation_quality(facts: DataFrame, recommended: DataFrame, cutoff: int, n: int = 10) -> DataFrame:
    """How many products that accounts added after day ``cutoff`` were on their
    lists: the ``recommended`` ones, and the ``n`` products that most accounts
    had added until then."""
    known = filter_known_user(facts).select(F.col("user_log_acct").alias("uid"), "product_skn", "date_id")
    before = known.where(F.col("date_id") <= cutoff).select("uid", "product_skn").distinct()
    later = known.where(F.col("date_id") > cutoff).select("uid", "product_skn").distinct()
    later = later.join(before.select("uid").distinct(), "uid", "left_semi")
    top = before.groupBy("product_skn").count().orderBy(F.desc("count"), "product_skn").limit(n)
    listed = recommended.select("uid", "product_skn", F.lit(True).alias("model"))
    seen = later.join(listed, ["uid", "product_skn"], "left").join(F.broadcast(top.select("product_skn", F.lit(True).alias("popular"))), "product_skn", "left")
    totals = seen.agg(F.count_distinct("uid").alias("accounts"), F.count("*").alias("carted"), F.count("model").alias("model"), F.count("popular").alias("popular"))
    rows = F.inline(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("hits")) for m in ("model", "popular")]))
    return totals.select("accounts", "carted", rows).select(
        "method", "accounts", "carted", "hits", F.when(F.col("carted") > 0, F.col("hits") / F.col("carted")).alias("recall")
    )
