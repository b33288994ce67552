"""Which devices belong to the same shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrec.session import new_work_dir, write_and_reread

# A device with more accounts, or an account with more devices, is shared by
# strangers: the device id of phones without ad tracking, or a test account.
MOST_LINKS = 10


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``node``, with the edges it has."""
    return edges.join(edges.groupBy("node").agg(F.min("other").alias("first")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of a node move to its smallest neighbour, or to the
    node itself if that is smaller."""
    both = edges.union(edges.select("other", "node")).distinct()
    larger = _nearest(both).where(F.col("other") > F.col("node"))
    return larger.select(F.col("other").alias("node"), F.least("node", "first").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of these."""
    near = _nearest(edges)
    moved = near.where(F.col("other") != F.col("first")).select(F.col("other").alias("node"), F.col("first").alias("other"))
    return moved.union(near.select("node", F.col("first").alias("other"))).distinct()


def smallest_connected(edges: DataFrame) -> DataFrame:
    """For every ``node`` that some chain of edges joins to a smaller one, the
    smallest such node as ``other``.

    Edges lead from ``node`` to a smaller ``other``.  Both steps keep what is
    connected and halve long chains, so few rounds are needed; each is written
    to shared storage, so a lost executor repeats one round at most.
    """
    spark, mark = edges.sparkSession, None
    while True:
        edges = write_and_reread(_small_star(_large_star(edges)), new_work_dir(spark, "device_links"))
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if seen == mark:
            return edges
        mark = seen


def shopper_identities(clicks: DataFrame, limit: int = MOST_LINKS) -> DataFrame:
    """Every device with the smallest device id of its shopper.

    Devices are linked by accounts seen on both.  Devices and accounts with
    more than ``limit`` links, counted before any is dropped, link nothing.
    """
    seen = clicks.where(F.col("udid") != "").select(F.col("udid").alias("browser_uniq_id"), F.col("uid").alias("account")).distinct()
    links = seen.where(F.col("account").isNotNull())
    kept = links
    for key in ("browser_uniq_id", "account"):
        shared = links.groupBy(key).count().where(F.col("count") > limit).select(key)
        kept = kept.join(shared, key, "left_anti")
    first = F.min("browser_uniq_id").over(Window.partitionBy("account"))
    edges = kept.select(F.col("browser_uniq_id").alias("node"), first.alias("other")).where("node <> other").distinct()
    shoppers = smallest_connected(edges).select(F.col("node").alias("browser_uniq_id"), F.col("other").alias("shopper"))
    devices = seen.select("browser_uniq_id").distinct().join(shoppers, "browser_uniq_id", "left")
    return devices.withColumn("shopper", F.coalesce("shopper", "browser_uniq_id"))
