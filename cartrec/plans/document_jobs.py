"""Document-collection jobs: load, parse, build, filter, count and
materialize collections of the shop's document store.

Each job reads and writes the collections of the lasting ``store`` it is
given (see :mod:`cartrec.sources.documents`).  Without one, the given
``doc_collections`` table is first loaded into a store created for the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrec.functions.columns import date_window
from cartrec.operators.history import filter_date_window, filter_known_user
from cartrec.plans.cart_jobs import fact_history
from cartrec.session import new_work_dir
from cartrec.sources import documents as docs
from cartrec.sources import keyed_documents
from cartrec.sources.tables import read_table

PEOPLE_SCHEMA = "name string, age int"
PARSE_SCHEMA = "name string, age int, test int, spark int"


def doc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_collections")


def load_store(spark: SparkSession, data_dir: str, collections: list[str] | None = None, **options: str) -> docs.DocumentStore:
    """A new store for this run holding the given collections (all by
    default) of the document table."""
    store = docs.open_store(new_work_dir(spark, "doc_store"), "people", create=True, **options)
    table = doc_table(spark, data_dir)
    if collections is not None:
        table = table.where(F.col("collection").isin(collections))
    docs.import_collections(table, store)
    return store


# DuckDB restatements.  Number documents hold one integer under the
# collection's name; people documents are relaxed JSON, made strict by
# quoting bare keys and turning single quotes into double quotes.
_NUMBER = "CAST(regexp_extract(doc, ':\\s*(-?[0-9]+)', 1) AS BIGINT)"
_STRICT = (
    "regexp_replace(regexp_replace(doc, '([{,]\\s*)([A-Za-z_][A-Za-z0-9_]*)\\s*:', '\\1\"\\2\":', 'g'), '''', '\"', 'g')"
)
_PEOPLE = f"""
SELECT doc_id, json_extract_string({_STRICT}, '$.name') AS name,
       CAST(json_extract({_STRICT}, '$.age') AS INTEGER) AS age
FROM doc_collections WHERE collection = 'people'
"""

COLLECTION_READ_RAW_SQL = "SELECT doc_id, doc FROM doc_collections WHERE collection = 'people'"


def collection_read_raw_job(spark: SparkSession, data_dir: str, collection: str = "people", store: docs.DocumentStore | None = None, **options: str) -> DataFrame:
    """One collection's documents as stored: id and exact text."""
    store = store or load_store(spark, data_dir, [collection])
    return docs.read_collection(spark, store, collection, **options)


def collection_infer_job(spark: SparkSession, data_dir: str, collection: str = "people", store: docs.DocumentStore | None = None) -> DataFrame:
    """A collection as a table of the union of its documents' fields."""
    store = store or load_store(spark, data_dir, [collection])
    return docs.infer_collection(spark, store, collection)


COLLECTION_TYPED_READ_SQL = f"SELECT name, age FROM ({_PEOPLE}) p"


def collection_typed_read_job(spark: SparkSession, data_dir: str, collection: str = "people", schema: str = PEOPLE_SCHEMA, store: docs.DocumentStore | None = None) -> DataFrame:
    """A collection read with a given schema; other fields are ignored."""
    store = store or load_store(spark, data_dir, [collection])
    return docs.read_collection_typed(spark, store, collection, schema)


DOCUMENT_MATCH_GT_SQL = f"SELECT doc_id, {_NUMBER} AS value FROM doc_collections WHERE collection = 'test' AND {_NUMBER} > 5"


def document_match_gt_job(
    spark: SparkSession, data_dir: str, collection: str = "test", field: str = "test", bound: int = 5, store: docs.DocumentStore | None = None
) -> DataFrame:
    """Documents whose numeric field is strictly above ``bound``, filtered in
    the scan."""
    store = store or load_store(spark, data_dir, [collection])
    return docs.match_documents(spark, store, collection, field, bound)


DOCUMENT_THRESHOLD_SELECT_SQL = f"SELECT name, age FROM ({_PEOPLE}) p WHERE age >= 100"


def document_threshold_select_job(
    spark: SparkSession, data_dir: str, field: str = "age", minimum: int = 100, columns: tuple[str, ...] = ("name", "age")
) -> DataFrame:
    """Chosen fields of typed people documents whose field is at least
    ``minimum``."""
    typed = collection_typed_read_job(spark, data_dir)
    return docs.filter_threshold(typed, field, minimum, list(columns))


DOCUMENT_COUNT_SQL = "SELECT collection, count(*) AS docs FROM doc_collections GROUP BY collection"


def document_count_job(spark: SparkSession, data_dir: str, store: docs.DocumentStore | None = None) -> DataFrame:
    """Documents per collection of the store."""
    return docs.count_documents(spark, store or load_store(spark, data_dir))


FIRST_ROWS_PREVIEW_SQL = "SELECT doc_id, doc FROM doc_collections WHERE collection = 'people' ORDER BY doc_id LIMIT 5"


def first_rows_preview_job(spark: SparkSession, data_dir: str, collection: str = "people", n: int = 5, store: docs.DocumentStore | None = None) -> DataFrame:
    """The first ``n`` documents of a collection in insertion (id) order."""
    store = store or load_store(spark, data_dir, [collection])
    return docs.first_rows(docs.read_collection(spark, store, collection), n, ["doc_id"])


COLLECTION_APPEND_SQL = f"""
SELECT {_NUMBER} AS spark FROM doc_collections WHERE collection = 'spark'
UNION ALL
SELECT {_NUMBER} AS spark FROM doc_collections WHERE collection = 'spark'
"""


def collection_append_job(spark: SparkSession, data_dir: str, source: str = "spark", target: str = "spark_copy", store: docs.DocumentStore | None = None) -> DataFrame:
    """Append a collection's documents twice to a new collection, the second
    time overriding a store default per call, and read the copy back."""
    store = store or load_store(spark, data_dir, [source], compression="none")
    source_docs = docs.read_collection(spark, store, source).select("doc")
    docs.append_collection(source_docs, store, target)
    docs.append_collection(source_docs, store, target, compression="gzip")
    return docs.read_collection_typed(spark, store, target, f"`{source}` bigint")


COLLECTION_OVERWRITE_SQL = f"SELECT {_NUMBER} AS test FROM doc_collections WHERE collection = 'test' AND {_NUMBER} >= 10"


def collection_overwrite_job(
    spark: SparkSession, data_dir: str, source: str = "test", target: str = "test_high", minimum: int = 10, store: docs.DocumentStore | None = None
) -> DataFrame:
    """Replace a collection, twice, with the source numbers at least
    ``minimum``; the second write leaves the same contents."""
    store = store or load_store(spark, data_dir, [source])
    high = docs.filter_threshold(
        docs.read_collection_typed(spark, store, source, f"`{source}` bigint"), source, minimum, [source]
    )
    built = docs.build_documents(high, [source])
    docs.overwrite_collection(built, store, target)
    docs.overwrite_collection(built, store, target)
    return docs.read_collection_typed(spark, store, target, f"`{source}` bigint")


NUMBER_COLLECTIONS_LOAD_SQL = f"""
WITH d AS (
  SELECT collection, {_NUMBER} AS v FROM doc_collections WHERE collection IN ('test', 'spark')
  UNION ALL SELECT 'test', range FROM range(1, 11)
)
SELECT collection, count(*) AS docs, count(*) FILTER (WHERE v > 5) AS above FROM d GROUP BY collection
"""


def number_collections_load_job(spark: SparkSession, data_dir: str, threshold: int = 5, store: docs.DocumentStore | None = None) -> DataFrame:
    """Append the documents {test: 1} to {test: 10} to collection test, then
    count each number collection in full and above ``threshold`` (filtered
    in the scan)."""
    names = ["test", "spark"]
    store = store or load_store(spark, data_dir, names)
    built = docs.build_documents(spark.range(1, 11).select(F.col("id").alias("test")), ["test"])
    docs.append_collection(built, store, "test")
    parts = []
    for name in names:
        total = docs.read_collection(spark, store, name).select(F.lit(1).alias("d"), F.lit(0).alias("a"))
        above = docs.match_documents(spark, store, name, name, threshold).select(F.lit(0).alias("d"), F.lit(1).alias("a"))
        parts.append(total.unionByName(above).withColumn("collection", F.lit(name)))
    # One zero row per collection, so an empty collection still gets its row.
    tagged = spark.createDataFrame([(0, 0, n) for n in names], "d int, a int, collection string")
    for part in parts:
        tagged = tagged.unionByName(part)
    return tagged.groupBy("collection").agg(
        F.sum("d").cast("bigint").alias("docs"), F.sum("a").cast("bigint").alias("above")
    )


PEOPLE_COLLECTION_LOAD_SQL = _PEOPLE


def people_collection_load_job(spark: SparkSession, data_dir: str, target: str = "people_clean", store: docs.DocumentStore | None = None) -> DataFrame:
    """Parse people documents into (doc_id, name, age), failing on text that
    is not relaxed JSON, and append them to a clean collection."""
    people = doc_table(spark, data_dir).where(F.col("collection") == "people").select("doc_id", "doc")
    parsed = docs.parse_documents(people, PEOPLE_SCHEMA)
    store = store or docs.open_store(new_work_dir(spark, "doc_store"), "people", create=True)
    docs.append_collection(docs.build_documents(parsed, ["name", "age"]), store, target)
    return docs.read_collection_typed(spark, store, target, PEOPLE_SCHEMA, with_id=True).select("doc_id", "name", "age")


def document_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed people records rendered as compact JSON documents, NULL fields
    left out."""
    people = doc_table(spark, data_dir).where(F.col("collection") == "people").select("doc_id", "doc")
    parsed = docs.parse_documents(people, PEOPLE_SCHEMA)
    return docs.build_documents(parsed, ["name", "age"]).select("doc_id", "doc")


RELAXED_JSON_PARSE_SQL = f"""
SELECT doc_id, collection, json_extract_string({_STRICT}, '$.name') AS name,
       CAST(json_extract({_STRICT}, '$.age') AS INTEGER) AS age,
       CAST(json_extract({_STRICT}, '$.test') AS INTEGER) AS test,
       CAST(json_extract({_STRICT}, '$.spark') AS INTEGER) AS spark
FROM doc_collections
"""


def relaxed_json_parse_job(spark: SparkSession, data_dir: str, schema: str = PARSE_SCHEMA) -> DataFrame:
    """Every document parsed with the given schema."""
    return docs.parse_documents(doc_table(spark, data_dir).select("doc_id", "collection", "doc"), schema)


COLLECTION_MATERIALIZE_SQL = f"SELECT name, age FROM ({_PEOPLE}) p WHERE age >= 100"


def collection_materialize_job(
    spark: SparkSession, data_dir: str, source: str = "people", target: str = "people_centenarian", minimum: int = 100, store: docs.DocumentStore | None = None
) -> DataFrame:
    """Filter a collection to documents aged ``minimum`` or more into a
    replaced collection and read it back with a typed schema."""
    store = store or load_store(spark, data_dir, [source])
    return docs.materialize_collection(spark, store, source, target, "age", minimum, ["name", "age"], PEOPLE_SCHEMA)


PROFILE_SCHEMA = "uid bigint, last_day bigint, products array<int>"

CART_PROFILE_PUBLISH_SQL = """
WITH f AS (
  SELECT user_log_acct AS uid, date_id, product_skn, date_id > 20251031 AS late
  FROM cart_fact_history WHERE date_id > 20251024 AND date_id <= 20251107 AND user_log_acct IS NOT NULL
)
SELECT uid, max(date_id) AS last_day, list_sort(list_distinct(list(product_skn))) AS products
FROM f WHERE late OR uid NOT IN (SELECT uid FROM f WHERE late) GROUP BY uid
"""


def publish_profiles(facts: DataFrame, store: docs.DocumentStore, collection: str, as_of: str, window_days: int = 7) -> None:
    """Write each account's last cart day and distinct products of the window
    before ``as_of`` as its document; other accounts keep theirs."""
    recent = filter_known_user(filter_date_window(facts, *date_window(as_of, 0, -window_days)))
    profiles = recent.groupBy(F.col("user_log_acct").alias("uid")).agg(
        F.max("date_id").alias("last_day"), F.array_sort(F.collect_set("product_skn")).alias("products")
    )
    keyed_documents.upsert_documents(profiles, store, collection, PROFILE_SCHEMA, "uid")


def cart_profile_publish_job(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-11-01,2025-11-08",
    collection: str = "cart_profiles",
    store: docs.DocumentStore | None = None,
) -> DataFrame:
    """Publish the profiles of each day of ``as_of`` (comma-separated), one run
    after the other, and return the collection."""
    store = store or docs.open_store(new_work_dir(spark, "doc_store"))
    for day in as_of.split(","):
        publish_profiles(fact_history(spark, data_dir), store, collection, day)
    return keyed_documents.read_keyed(spark, store, collection, PROFILE_SCHEMA, "uid")
