"""Product suggestions from what accounts added to the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.operators import affinity
from cartrec.plans.cart_jobs import fact_history
from cartrec.session import new_work_dir, write_and_reread

PRODUCTS_CARTED_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT user_log_acct AS uid, product_skn FROM cart_fact_history WHERE user_log_acct IS NOT NULL),
p AS (
  SELECT a.product_skn, b.product_skn AS also_skn, count(*) AS accounts
  FROM c a JOIN c b ON a.uid = b.uid AND a.product_skn <> b.product_skn GROUP BY ALL
)
SELECT product_skn, row_number() OVER (PARTITION BY product_skn ORDER BY accounts DESC, also_skn) AS rank, also_skn, accounts
FROM p QUALIFY rank <= 10
"""


def products_carted_together_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every product page the products most often added to the cart by the
    same accounts."""
    return affinity.carted_together(fact_history(spark, data_dir), n)


def cart_based_recommendations_job(
    spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None, blocks: int | None = None
) -> DataFrame:
    """Products for every signed-in account, from an implicit-feedback model of
    the stored facts; its vectors are exported below ``out_dir``."""
    model, accounts = affinity.fit_carts(fact_history(spark, data_dir), blocks=blocks)
    affinity.export_cart_factors(model, accounts, out_dir or new_work_dir(spark, "cart_factors"))
    return affinity.recommend_for_accounts(model, accounts, n)


def cart_recommendation_quality_job(
    spark: SparkSession, data_dir: str, cutoff: int = 20251031, n: int = 10, out_dir: str | None = None, blocks: int | None = None
) -> DataFrame:
    """How many add-to-carts after ``cutoff`` a model of the facts until then
    foresees, next to a plain list of the most popular products."""
    facts = fact_history(spark, data_dir)
    model, accounts = affinity.fit_carts(facts.where(F.col("date_id") <= cutoff), blocks=blocks)
    affinity.export_cart_factors(model, accounts, out_dir or new_work_dir(spark, "cart_factors"))
    lists = write_and_reread(affinity.recommend_for_accounts(model, accounts, n), new_work_dir(spark, "cart_lists"))
    return affinity.recommendation_quality(facts, lists, cutoff, n)
