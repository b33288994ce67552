"""The corpus operators applied to whole tables stored as
``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.llm import clustering, exact_duplicates, language, packing, privacy, quality, repeated_passages, segmentation, shingle_join, text_search, toxicity, url_filter, vector_search
from cartrec.llm.features import held_out

# Hosts and paths known to be wanted or unwanted.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path or tokenizer_file())


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, with the newer half of the documents screened
    against the older half."""
    docs = _table(spark, data_dir, "documents")
    return exact_duplicates.duplicate_groups(docs, exact_duplicates.newer_half(docs))


def document_quality_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document, learned from ``labels``."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit(docs, _table(spark, data_dir, "labels"))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the ``lang`` column."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(docs, language.fit(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_vectors_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The nearest vectors of every fiftieth embedding among all others."""
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k)


def judged_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the url of every page."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = privacy.find_personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in privacy.KINDS],
        F.sha2(privacy.span_digest(F.col("spans")), 256).alias("base_sha256"),
        privacy.span_digest(F.concat("spans", "terms")).alias("spans"),
    )


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 %
    alike."""
    return shingle_join.similar_documents(_table(spark, data_dir, "documents"), size=4, num=85, den=100).drop("group_id")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_passages.remove_repeated(_table(spark, data_dir, "documents"))


def sampled_segmentations_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document, each with a digest
    of the text that its ids decode to."""
    path = model_path or tokenizer_file("piece_bpe_32k.model")
    samples = segmentation.sample_segmentations(_table(spark, data_dir, "documents"), path)
    decoded = segmentation.decode(samples, path, keep_ids=True)
    return decoded.select("doc_id", "sample", "ids", "log_prob", "inclusion", F.sha2("text", 256).alias("text_sha256"))


def clustered_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of 64 components in one of 40 clusters."""
    return clustering.cluster(_table(spark, data_dir, "embeddings"))


def ranked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return text_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for every document, learned from ``labels``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity.fit(docs, _table(spark, data_dir, "labels"))).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
