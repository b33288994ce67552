"""Find and remove personal data, and words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each distinct value is a protected entity, and so is the mail domain, network,
issuer or area it belongs to.  Words that share documents with an
entity far more often than chance reveal it even after it is masked; the
corpus's own counts tell how much.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartrec.llm.text import keyed, stored

# Patterns by kind.  Possessive repetition and look-behinds keep the scan of
# long runs linear; the matches are those of the plain greedy patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS]
TERM = "term"

GENERALISE_AT = 0.5  # share of an entity's information that a word gives away
REMOVE_AT = 0.8
WORD_CELLS = 1 << 20  # cells of hashed words; more leave fewer words to count
CHUNK = 1_000  # characters of a text that are copied to reach one of them
SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _before(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number the result of ``add`` over 0 and all numbers before it.

    Arrays can only grow by copying, so blocks of about the square root of the
    array's size are totalled first and then gone through apart.
    """
    zero = F.lit(0).cast("long")

    def run(part: Column, start: Column) -> Column:
        state = F.struct(start.alias("at"), F.array().cast("array<long>").alias("done"))
        step = lambda s, x: F.struct(add(s["at"], x).alias("at"), F.concat(s["done"], F.array(s["at"])).alias("done"))
        return F.aggregate(part, state, step)["done"]

    def blocks(v: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(v))), F.lit(1)).cast("int")
        last = F.greatest(F.ceil(F.size(v) / size) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(v, i * size + 1, size))

    totals = lambda parts: F.transform(parts, lambda part: F.aggregate(part, zero, add))
    return _with(_with(numbers, blocks), lambda parts: F.flatten(F.zip_with(parts, run(totals(parts), zero), run)))


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """All valid matches with their positions in code points, end exclusive.

    The text between the matches gives the positions.
    """

    def placed(m: Column) -> Column:
        pairs = F.zip_with(m["values"], F.slice(m["gaps"], 1, F.size(m["values"])), lambda v, g: F.struct(v.alias("value"), F.length(g).alias("gap")))
        lengths = F.transform(pairs, lambda p: (p["gap"] + F.length(p["value"])).cast("long"))

        def span(p: Column, before: Column) -> Column:
            start = before + p["gap"]
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(p["value"])).alias("end"), p["value"].alias("value"))

        found = F.filter(F.zip_with(pairs, _before(lengths, lambda x, y: x + y), span), lambda s: _valid(kind, s["value"]))
        return F.when(F.size(m["values"]) > 0, found).otherwise(F.array().cast(SPAN))

    return _with(F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps")), placed)


def _luhn(digits: Column) -> Column:
    """True if the digits' check sum is a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    folded = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(folded, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """All spans of personal data, by kind and then position."""
    return F.concat(*[_matches(text, F.lit(pattern), kind) for kind, pattern in PATTERNS.items()])


def _words(text: Column) -> Column:
    """Distinct lower-case words of at least three letters outside of e-mail
    addresses, the only personal data that holds letters."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.filter(F.split(F.lower(plain), r"[^\p{L}]+"), lambda w: F.length(w) >= 3))


def _disclosure(with_word: Column, total: int) -> Column:
    """The share of an entity's information that a word gives away.

    This is their pointwise mutual information over the entity's own
    information, from smoothed counts: the word counts as if it stood in one
    more text without the entity, and n texts with both weigh n / (n + 1).
    """
    chance = F.col("with_entity") / F.lit(float(total))
    share = F.col("together") / (with_word + F.col("together") / F.col("texts"))
    weight = F.col("texts") / (F.col("texts") + 1)
    return F.when(chance < 1, weight * F.log(share / chance) / -F.log(chance)).otherwise(0.0)


def _circle(span: Column) -> Column:
    """The wider entity that a value belongs to: a mail domain, a network, a
    card's issuer or the area of a phone number."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    wider = (
        F.when(span["kind"] == "email", F.lower(F.substring_index(span["value"], "@", -1)))
        .when(span["kind"] == "ip", F.substring_index(span["value"], ".", 2))
        .when(span["kind"] == "card", F.left(digits, F.lit(6))).otherwise(F.left(digits, F.lit(4)))
    )
    return F.concat_ws(":", F.lit("circle"), span["kind"], wider)


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words that give protected entities away, by the row of ``found`` that
    holds both, with their ``disclosure``: 1 if a word occurs nowhere else, 0
    if it is independent.

    Every entity is judged with every word of its documents, and so is the
    wider one it belongs to, for which the evidence of several values adds up.
    Entities that occur in the same rows are judged as one, and copies of a text
    are one piece of evidence.  One text alone never discloses ``GENERALISE_AT``,
    so only entities of several texts are paired with words.
    """
    private = found.filter(F.size("spans") > 0)
    names = F.flatten(F.transform("spans", lambda s: F.array(F.concat_ws(":", s["kind"], F.lower(s["value"])), _circle(s))))
    mentions = private.select("row", "text_key", F.explode(F.array_distinct(names)).alias("entity"))
    places = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias("x"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("y"),
        F.min("text_key").alias("one_text"), F.max("text_key").alias("other_text"),
    ).filter("one_text <> other_text")
    places = places.select("entity", "with_entity", F.xxhash64("with_entity", "x", "y").alias("place"))
    placed = stored(mentions.join(places, "entity").select("row", "place", "with_entity").distinct(), "entity-places")
    words = private.select("row", "text_key", F.explode(_words(F.col("text"))).alias("word")).join(placed, "row")
    total = docs.count()
    pairs = (
        words.groupBy("place", "with_entity", "word", "text_key").agg(F.count("*").alias("rows"))
        .groupBy("place", "with_entity", "word").agg(F.count("*").alias("texts"), F.sum("rows").alias("together"))
        # What the word would disclose if it stood nowhere else.
        .filter(_disclosure(F.col("together"), total) >= GENERALISE_AT)
    )
    pairs = stored(pairs, "entity-words")
    if not pairs.limit(1).count():
        return words.select("row", "word", F.lit(0.0).alias("disclosure")).limit(0)
    # Only words that share a cell with a word of the pairs are moved and counted.
    cell = F.pmod(F.xxhash64("word"), F.lit(WORD_CELLS)).alias("cell")
    cells = F.broadcast(pairs.select(cell).distinct())
    used = docs.select(F.explode(_words(F.col("text"))).alias("word")).select("word", cell).join(cells, "cell", "left_semi")
    used = used.groupBy("word").agg(F.count("*").alias("with_word"))
    terms = pairs.join(used, "word").select("place", "word", _disclosure(F.col("with_word"), total).alias("disclosure"))
    terms = stored(terms.filter(F.col("disclosure") >= GENERALISE_AT), "revealing-words")
    return words.join(terms, ["place", "word"]).select("row", "word", "disclosure")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data and of revealing words in each document.

    NULL text counts as empty.  Repeated rows are returned as often as they
    occur, also without a doc_id; an empty table gives no rows.  Columns:
    doc_id, text_key, ``spans`` by kind and start, and ``terms`` of kind
    ``term``, whose value is ``remove`` or ``generalise``.
    """
    docs = keyed(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    found = docs.withColumn("spans", personal_spans(F.col("text"))).withColumn("row", F.monotonically_increasing_id())
    # Only texts with personal data are read again.
    found = stored(found.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal-spans")
    told = revealing_terms(docs, found).groupBy("row").agg(
        F.collect_set("word").alias("words"), F.collect_set(F.when(F.col("disclosure") >= REMOVE_AT, F.col("word"))).alias("gone")
    )
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    placed = found.select("row", "text").join(told, "row").select("row", "gone", _matches(F.col("text"), pattern, TERM).alias("terms"))
    action = lambda s: F.when(F.array_contains("gone", F.lower(s["value"])), "remove").otherwise("generalise")
    placed = placed.select("row", F.transform("terms", lambda s: s.withField("value", action(s))).alias("terms"))
    return found.select("row", "doc_id", "text_key", "spans").join(placed, "row", "left").select(
        "doc_id", "text_key", "spans", F.coalesce("terms", F.array().cast(SPAN)).alias("terms")
    )


def span_digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """``docs`` with personal data replaced by its kind, as in ``<email>``,
    revealing words by ``<term>`` or by nothing.  All columns and rows stay.

    Where spans overlap, the one that starts first names the replacement.
    """
    found = found or find_personal_data(docs)
    spans = (
        found.select("doc_id", "text_key", F.array_sort(F.transform(
            F.concat("spans", "terms"),
            lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"), s["value"].alias("value")),
        )).alias("marks"))
        .filter(F.size("marks") > 0).dropDuplicates(["doc_id", "text_key"])
    )
    text = F.col("text").cast("string")
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def masked(chunks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            """The text from ``start`` to ``end``, by the chunks it lies in."""
            first = F.floor(start / CHUNK).cast("int")
            near = F.array_join(F.slice(chunks, first + 1, F.floor((end - 1) / CHUNK).cast("int") - first + 1), "")
            return F.when(end > start, F.substring(near, (start - first * CHUNK + 1).cast("int"), (end - start).cast("int"))).otherwise("")

        def replaced(mark: Column, done: Column) -> Column:
            label = F.when((mark["kind"] == TERM) & (mark["value"] == "remove"), "").otherwise(F.concat(F.lit("<"), mark["kind"], F.lit(">")))
            return F.when(mark["start"] < done, "").otherwise(F.concat(part(done, mark["start"]), label))

        ends = F.transform("marks", lambda m: -m["back"])
        return F.concat(F.array_join(F.zip_with("marks", _before(ends, lambda x, y: F.greatest(x, y)), replaced), ""), part(F.array_max(ends), F.length(text).cast("long")))

    clean = F.when(F.col("marks").isNull(), text).otherwise(_with(chunks, masked))
    rows, spans = keyed(docs), spans.select(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_text"), "marks")
    rows = rows.join(spans, rows["doc_id"].eqNullSafe(F.col("span_doc")) & (F.col("text_key") == F.col("span_text")), "left")
    return rows.select(*[clean.alias(c) if c == "text" else F.col(c) for c in docs.columns])
