"""Personal data against the plain patterns in Python; all addresses and
numbers in these texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

from cartrec.llm import jobs, privacy
from cartrec.llm.privacy import find_personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """All spans by the plain patterns, as kind:start:end."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


ODD = [
    None, "", "a@b.c@d.e a@b.c%x@d.e @x.y a@b a@b. .@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.4 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1111-1 4111  1111 12345678901234567890", "+1 (499) 555-65 +123 ++12345678 +1234567890123456 +49-30-1234567.",
    "é\U0001f600 ü@x.de ü x@y.de \U0001f600 +12345678", "1" * 9_000, "1 " * 60_000, "a" * 9_000 + "@b.c", "a.b@" * 9_000, "+1" + "-" * 50_000, "x@y" + ".z" * 50_000,
]


def test_spans_equal_the_plain_patterns(spark, sf_mid, odd_dir):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, spans string")
    for r in find_personal_data(docs).collect():
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.spans) == plain(ODD[r.doc_id] or ""), ODD[r.doc_id][:80]
    for sf in (sf_mid, odd_dir):
        want = sorted((repr(r.doc_id), hashlib.sha256(plain(r.text or "").encode()).hexdigest()) for r in spark.read.parquet(f"{sf}/documents.parquet").collect())
        got = sorted((repr(r.doc_id), r.base_sha256) for r in jobs.personal_data_job(spark, sf).collect())
        assert got == want


def test_words_that_reveal_an_address_are_masked(spark):
    """One name always stands beside one made-up address, in new surroundings
    each time; common words and single mentions are left alone."""
    words = ["red", "blue", "green", "grey", "pink", "black"]
    rows = [(i, f"the {w} letter of Zorblax to zor@mail.example about {w}s") for i, w in enumerate(words)]
    rows += [(i, f"the letter about nothing, of {i}") for i in range(10, 200)]
    rows += [(300, "the once@only.example Quimby"), (301, None), (301, "10.0.0.1, 10.0.0.1"), (None, "x@y.de")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, terms string")
    clean = redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = [(r.doc_id, r.text) for r in clean.collect()]
    assert (0, "the red letter of  to <email> about reds") in texts
    assert (10, "the letter about nothing, of 10") in texts
    assert (300, "the <email> Quimby") in texts and (301, None) in texts and (301, "<ip>, <ip>") in texts
    assert (None, "<email>") in texts
    assert redact(docs.limit(0)).count() == 0


def test_words_far_from_a_rarely_named_address_are_masked(spark):
    """Two texts name one made-up address and, far away, the same person; a
    word that only copies of one text share with an address is left alone."""
    filler = "the letter about nothing " * 20
    rows = [(i, f"Zorblax {w} {filler} zor@mail.example") for i, w in enumerate(["red", "blue"])]
    rows += [(i, f"Quimby {filler} once@only.example") for i in (5, 6, 7)] + [(None, f"{filler} zor@mail.example zorblax")]
    rows += [(i, f"{filler} of {i}") for i in range(10, 200)]
    texts = {(r.doc_id, r.text) for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, word in enumerate(["red", "blue"]):
        assert (i, f"<term> {word} {filler} <email>") in texts
    assert (None, f"{filler} <email> <term>") in texts
    assert {(i, f"Quimby {filler} <email>") for i in (5, 6, 7)} <= texts


def test_many_addresses_in_one_text(spark):
    """Time grows little faster than the number of made-up addresses."""
    text = " ".join(f"name{i}@mail{i % 7}.example" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id long, text string")
    start = time.monotonic()
    assert {r.doc_id: r.text for r in redact(docs).collect()} == {1: " ".join(["<email>"] * 100_000), 2: "nothing here"}
    assert time.monotonic() - start < 60


def test_only_words_that_may_reveal_something_are_counted(spark, monkeypatch):
    """Made-up addresses of one text are not paired with its words, as one text
    never discloses enough."""
    kept = {}
    monkeypatch.setattr(privacy, "stored", lambda df, label: kept.setdefault(label, df.persist()))
    rows = [(i, f"the letter {w} Zorblax to zor@mail.example") for i, w in enumerate(["red", "blue", "green"])]
    rows += [(i, f"words of their own for a{i}@b{i}.example") for i in range(10, 40)] + [(i, f"nothing {i}") for i in range(50, 200)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.terms} == {0, 1, 2}
    assert kept["entity-places"].count() == 3
