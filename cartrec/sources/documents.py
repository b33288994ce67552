"""A document store kept as JSON text files, one folder per collection.

``<root>/collection=<name>/`` holds one record per document, ended by the
record separator U+001E so that documents may span lines.  Each stored record
is the document's own JSON text with its id added as the first field
``_stored_id``, so collections read as tables through Spark's JSON source: fields
of all documents are unioned, comparisons on top-level fields are pushed
into the scan, and reading one collection prunes the others.  Relaxed JSON
(bare keys, single quotes) is accepted everywhere.

A document database reached through a Spark connector can be used instead
by passing its ``fmt`` and options; that path is not exercised here.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartrec.session import read_if_present
from cartrec.sources import outputs

# Parser options for relaxed JSON documents.
RELAXED_JSON = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "FAILFAST"}

# Name of the field that holds the id in a stored line; documents may have an
# ``_id`` of their own.
ID_FIELD = "_stored_id"

# Ends each stored document; JSON text cannot hold this control character.
RECORD_END = "\x1e"

# A stored record: the id field inserted right after the opening brace.
_STORED_LINE = r'(?s)^(\s*)(\{"_stored_id":"(?:[^"\\]|\\.)*+"),?(.*)$'


@dataclass
class DocumentStore:
    """Where collections live: a root folder, a format and default options
    for reads and writes."""

    root: str
    default_collection: str = "documents"
    fmt: str = "jsonl"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, name: str | None = None) -> str:
        return f"{self.root.rstrip('/')}/collection={name or self.default_collection}"


def open_store(
    root: str, default_collection: str = "documents", create: bool = False, fmt: str = "jsonl", **options: str
) -> DocumentStore:
    """A store at ``root``; ``create=True`` marks it as written by this
    process, which allows its collections to be replaced.  ``fmt`` names a
    Spark connector for a document database instead of JSON-lines folders."""
    if create:
        outputs.claim(root)
    return DocumentStore(root, default_collection, fmt, dict(options))


def new_doc_ids() -> F.Column:
    """30-hex document ids: 8 hex of the insert time in seconds, 6 random
    hex for this write and the whole per-row counter in 16 hex."""
    write_tag = uuid.uuid4().hex[:6]
    return F.lower(
        F.concat(
            F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 8, "0"),
            F.lit(write_tag),
            F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0"),
        )
    )


def build_documents(df: DataFrame, fields: list[str], doc_col: str = "doc") -> DataFrame:
    """Render the given fields of each row as a compact JSON object, in
    field order; NULL fields are left out, non-ASCII text is kept as is."""
    keep = [c for c in df.columns if c not in fields]
    return df.select(*keep, F.to_json(F.struct(*fields)).alias(doc_col))


def parse_documents(df: DataFrame, schema: str | T.StructType, col: str = "doc") -> DataFrame:
    """Parse relaxed JSON text into the fields of ``schema``; absent or null
    fields give NULL, other fields are ignored, and text that is not JSON
    fails the job."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    # In brackets, text after the document is an error or a second element.
    found = F.from_json(F.concat(F.lit("["), F.col(col), F.lit("]")), T.ArrayType(schema), RELAXED_JSON)
    fail = F.raise_error(F.concat(F.lit("not one JSON document: "), F.col(col)))
    parsed = F.when(F.col(col).isNull() | (F.size(found) == 1), F.get(found, F.lit(0))).otherwise(fail)
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, parsed.alias("_doc")).select(*keep, "_doc.*")


def _stored_lines(docs: DataFrame) -> DataFrame:
    return docs.select(_line_expr(docs))


def _file_options(store: DocumentStore, **options: str) -> dict[str, str]:
    return {"lineSep": RECORD_END, **store.options, **options}


def _connector_options(store: DocumentStore, name: str | None, options: dict[str, str]) -> dict[str, str]:
    return {**store.options, "collection": name or store.default_collection, **options}


def _connector_read(spark: SparkSession, store: DocumentStore, name: str | None, options: dict[str, str]) -> DataFrame:
    return spark.read.format(store.fmt).options(**_connector_options(store, name, options)).load()


def _write(docs: DataFrame, store: DocumentStore, name: str | None, mode: str, options: dict[str, str]) -> None:
    if store.fmt != "jsonl":
        # A connector receives the rows as given (records or JSON text, as
        # the connector expects), with the collection named in its options.
        docs.write.format(store.fmt).options(**_connector_options(store, name, options)).mode(mode).save()
        return
    text_opts = {k: v for k, v in _file_options(store, **options).items() if k in ("compression", "lineSep")}
    _stored_lines(docs).write.options(**text_opts).mode(mode).text(store.path(name))


def append_collection(docs: DataFrame, store: DocumentStore, name: str | None = None, **options: str) -> None:
    """Add documents (a ``doc`` JSON column, and ``doc_id`` if known) to a
    collection; per-call options override the store's defaults.  A rerun
    adds the documents again."""
    _write(docs, store, name, "append", options)


def overwrite_collection(docs: DataFrame, store: DocumentStore, name: str, **options: str) -> None:
    """Replace a collection with the given documents.  Only collections of
    a folder store this process created can be replaced."""
    if store.fmt == "jsonl" and not outputs.owns(store.root):
        raise PermissionError(f"refusing to replace a collection of a store not created by this run: {store.root}")
    _write(docs, store, name, "overwrite", options)


def import_collections(table: DataFrame, store: DocumentStore) -> None:
    """Load a table of (doc_id, collection, doc) rows into the store, one
    folder per collection, in one write."""
    lines = table.select("collection", _line_expr(table))
    lines.write.mode("append").partitionBy("collection").text(store.root, lineSep=_file_options(store)["lineSep"])


def _line_expr(docs: DataFrame) -> F.Column:
    """The stored line of each document: its text with ``"_stored_id":"<id>"``
    inserted after the opening brace (and a comma unless the document is
    empty).  Everything else in the text is kept byte for byte."""
    doc = F.col("doc")
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else new_doc_ids()
    space = F.regexp_extract(doc, r"^(\s*)\{", 1)
    rest = F.substring(doc, F.length(space) + 2, F.length(doc))
    empty = F.regexp_like(doc, F.lit(r"^\s*\{\s*\}\s*$"))
    bad = doc.isNull() | ~F.regexp_like(doc, F.lit(r"^\s*\{")) | F.contains(doc, F.lit(RECORD_END))
    prefix = F.rtrim(F.to_json(F.struct(F.coalesce(doc_id, F.lit("")).alias(ID_FIELD))), F.lit("}"))
    line = F.when(bad, F.raise_error(F.lit("a stored document must be the text of a JSON object"))).otherwise(
        F.when(empty, F.concat(space, prefix, rest)).otherwise(F.concat(space, prefix, F.lit(","), rest))
    )
    return line.alias("value")


def read_collection(spark: SparkSession, store: DocumentStore, name: str | None = None, **options: str) -> DataFrame:
    """Documents of a collection as stored: ``doc_id`` and the exact
    ``doc`` text.  Per-call options override the store's defaults."""
    if store.fmt != "jsonl":
        df = _connector_read(spark, store, name, options)
        fields = [c for c in df.columns if c != "_id"]
        doc_id = F.col("_id").cast("string") if "_id" in df.columns else F.lit(None).cast("string")
        return df.select(doc_id.alias("doc_id"), F.to_json(F.struct(*fields)).alias("doc"))
    text_opts = {k: v for k, v in _file_options(store, **options).items() if k in ("lineSep", "wholetext")}
    raw = read_if_present(spark, store.path(name), "text", "value string", **text_opts)
    m = F.regexp_extract
    return raw.select(
        F.get_json_object(F.concat(m("value", _STORED_LINE, 2), F.lit("}")), f"$.{ID_FIELD}").alias("doc_id"),
        F.concat(m("value", _STORED_LINE, 1), F.lit("{"), m("value", _STORED_LINE, 3)).alias("doc"),
    )


def infer_collection(spark: SparkSession, store: DocumentStore, name: str | None = None) -> DataFrame:
    """A collection as a table whose columns are the union of its
    documents' fields (an absent field is NULL), without the id."""
    if store.fmt != "jsonl":
        return _connector_read(spark, store, name, {}).drop("_id")
    df = read_if_present(spark, store.path(name), "json", **RELAXED_JSON, **_file_options(store))
    return df.drop(ID_FIELD)


def read_collection_typed(
    spark: SparkSession, store: DocumentStore, name: str | None, schema: str | T.StructType, with_id: bool = False
) -> DataFrame:
    """A collection read with the caller's schema; other fields are
    ignored."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    id_field = ID_FIELD if store.fmt == "jsonl" else "_id"
    full = T.StructType([T.StructField(id_field, T.StringType()), *schema.fields])
    if store.fmt != "jsonl":
        opts = _connector_options(store, name, {})
        df = spark.read.format(store.fmt).schema(full).options(**opts).load()
    else:
        df = read_if_present(spark, store.path(name), "json", full, **RELAXED_JSON, **_file_options(store))
    if with_id:
        return df.withColumnRenamed(id_field, "doc_id")
    return df.drop(id_field)


def match_documents(
    spark: SparkSession, store: DocumentStore, name: str, field: str, gt: float, field_type: str = "bigint"
) -> DataFrame:
    """Documents whose ``field`` is strictly above ``gt``, filtered inside
    the JSON scan; documents without the field drop out."""
    typed = read_collection_typed(spark, store, name, f"`{field}` {field_type}", with_id=True)
    return typed.where(F.col(field) > gt).select("doc_id", F.col(field).alias("value"))


def count_rows(df: DataFrame) -> DataFrame:
    """The number of documents of a whole or filtered collection, as ``n``."""
    return df.agg(F.count("*").alias("n"))


def count_documents(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """Documents per collection of the store."""
    line_sep = _file_options(store)["lineSep"]
    found = read_if_present(spark, store.root, "text", "value string, collection string", lineSep=line_sep)
    return found.groupBy("collection").agg(F.count("*").alias("docs"))


def first_rows(df: DataFrame, n: int = 1, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*(order_by or df.columns[:1])).limit(n)


def filter_threshold(df: DataFrame, field: str, minimum: float, columns: list[str]) -> DataFrame:
    """Chosen columns of rows whose ``field`` is at least ``minimum``; NULL
    drops out."""
    return df.where(F.col(field) >= minimum).select(columns)


def materialize_collection(
    spark: SparkSession,
    store: DocumentStore,
    src: str,
    dst: str,
    field: str,
    minimum: float,
    columns: list[str],
    schema: str | T.StructType,
) -> DataFrame:
    """Filter collection ``src`` (read as the union of its fields) to
    documents whose ``field`` is at least ``minimum``, replace collection
    ``dst`` with their ``columns``, and read ``dst`` back with ``schema``."""
    kept = filter_threshold(infer_collection(spark, store, src), field, minimum, columns)
    overwrite_collection(build_documents(kept, columns), store, dst)
    return read_collection_typed(spark, store, dst, schema)
