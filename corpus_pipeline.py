"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: low-quality documents go, then
exact copies, then near copies; personal data is masked and the rest is packed
into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.llm import exact_duplicates, packing, privacy, quality, shingle_join
from cartrec.llm.jobs import tokenizer_file
from cartrec.llm.text import only_rows, stored

QUALITY_THRESHOLD = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that similar labelled documents vote down."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model).filter(F.col("quality_score") >= QUALITY_THRESHOLD).drop("quality_score")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return only_rows(docs, exact_duplicates.duplicate_groups(docs, exact_duplicates.newer_half(docs)).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingle sets that
    are at least 80 % alike: the one with the smallest doc_id, if any has one."""
    groups = shingle_join.similar_documents(docs, count_links=False)
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("first")
    return only_rows(docs, groups.groupBy("group_id").agg(first).select("first.*"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that reveal it."""
    return privacy.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens into sequences, with the token ids of every piece."""
    return packing.pack_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
