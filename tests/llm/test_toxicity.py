"""Toxicity: the clause grammar, held-out accuracy and odd rows.

The insults and threats below are made up for these tests.
"""

from __future__ import annotations

import itertools

from cartrec.llm import jobs, toxicity
from cartrec.llm.toxicity import ToxicityModel


def test_clauses_count_by_their_use():
    rate = ToxicityModel({}, -2.0).scorer()
    aimed, bare, denied, quoted, clean = map(rate, (
        "You are such an idiot.", "An idiot.", "You are not an idiot.", "They said you are an idiot.", "You are here. Idi otic.",
    ))
    assert aimed > 0.7 > quoted and aimed > bare > max(denied, quoted) > clean
    assert rate("Idiot, du!") == rate("Du Idiot!") == aimed
    assert rate("He was not here. You idiot!") == aimed
    assert rate("I will kill you") > 0.7 and rate("They kill time") == clean == rate("")
    assert rate("idiot " * 50) == rate("idiot")


def test_learned_stems_count_like_listed_insults():
    rate = ToxicityModel({"blorp": 6.0}, -2.0).scorer()
    assert rate("what a blorpish thing") > 0.9 and rate("what a blor") < 0.2


def test_composed_grammar_equals_its_steps_in_turn():
    steps = (toxicity.negation, toxicity.report, toxicity.address)
    words = (toxicity.OTHER, toxicity.END, toxicity.INSULT, toxicity.THREAT, toxicity.TARGET, toxicity.NOT, toxicity.SAYS)
    for clause in itertools.product(words, repeat=5):
        state, single = 0, [0, 0, 0]
        for symbol in clause:
            out = symbol
            for i, step in enumerate(steps):
                single[i], out = step(single[i], out)
            state, composed = toxicity.GRAMMAR[state][symbol]
            assert composed == out


def test_held_out_labels_are_found(spark, data_root):
    sf = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.document_toxicity_job(spark, sf).filter("held_out").join(labels, "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.88 and rows.predicted[rows.toxic == 0].mean() < 0.02
    assert rows.score.between(0, 1).all() and ((rows.score >= 0.7) == (rows.predicted == 1)).all()


def test_odd_rows_and_empty_tables(spark):
    rows = [(i, f"plain words of text {i}" + " zorgling" * (i % 2), "x") for i in range(200)]
    odd = [(None, "zorgling", None), (300, None, "x"), (301, "", "x"), (1, "plain", "x"), (302, "words " * 100_000 + "zorgling", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1, None), (None, 1), (3, 1)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    assert scored.columns == docs.columns and scored.count() == 205
    score = {r.doc_id: r.toxicity for r in scored.filter("doc_id IS NULL OR doc_id > 1").collect()}
    assert min(score[None], score[302], score[3]) > 0.7 > max(score[300], score[301], score[2])
    none = docs.limit(0)
    assert toxicity.score(none, toxicity.fit(none, labels.limit(0))).count() == 0
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).filter("toxicity > 0.7").count() == 0
