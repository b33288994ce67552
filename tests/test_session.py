"""Where jobs write, and the size check behind broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartrec import session


def test_work_dir_prefers_the_session_setting(spark, scratch):
    before = spark.conf.get(session.WORK_DIR_SETTING, None)
    spark.conf.set(session.WORK_DIR_SETTING, scratch + "/")
    try:
        assert session.work_root(spark) == scratch
        a, b = session.new_work_dir(spark, "x"), session.new_work_dir(spark, "x")
        assert a != b and a.startswith(scratch + "/cartrec/x-")
    finally:
        if before is None:
            spark.conf.unset(session.WORK_DIR_SETTING)
        else:
            spark.conf.set(session.WORK_DIR_SETTING, before)


def test_work_dir_falls_back_to_the_checkpoint_folder(spark):
    before = spark.conf.get(session.WORK_DIR_SETTING, None)
    spark.conf.unset(session.WORK_DIR_SETTING)
    try:
        root = session.work_root(spark)
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if checkpoint:
            assert root == checkpoint.rstrip("/")
        else:
            assert root.endswith("/cartrec-work")
    finally:
        if before is not None:
            spark.conf.set(session.WORK_DIR_SETTING, before)


def test_join_dimension_broadcasts_only_under_the_bound(spark):
    facts = spark.range(1000).withColumn("k", F.col("id") % 10)
    dim = spark.range(10).withColumnRenamed("id", "k")
    small = session.join_dimension(facts, dim, ["k"], max_rows=10)
    large = session.join_dimension(facts, dim, ["k"], max_rows=9)
    assert small.count() == large.count() == 1000
    hinted = small._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()
