"""Quality votes and language codes: held-out accuracy and odd rows."""

from __future__ import annotations

import math

import numpy as np

from cartrec.llm import jobs, language, quality


def test_quality_separates_held_out_labels(spark, data_root):
    sf = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{sf}/labels.parquet").groupBy("doc_id").agg({"quality": "max"}).toDF("doc_id", "quality")
    rows = jobs.document_quality_job(spark, sf).filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.98
    assert (good >= 0.3).mean() > 0.97 and (bad < 0.3).mean() > 0.9
    assert ((rows.score >= 0.3) == (rows.predicted == 1)).all()


def test_language_is_right_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_language_job(spark, sf_mid).filter("held_out").join(docs, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.98 and rows.score.between(0, 1).all()


def test_odd_rows_and_empty_tables(spark):
    rows = [(i, f"the cat sat on mat {i}", "en", "x") for i in range(20)] + [(i, f"der hund und die katze {i}", "de", "x") for i in range(20, 40)]
    odd = [(50, None, "en", "x"), (51, "", None, "x"), (None, "12 34", "de", None), (3, "the cat", "en", "x"), (52, "the cat " * 50_000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = {(r.doc_id, r.score): r.lang_pred for r in language.identify(docs, language.fit(docs)).collect()}
    assert len(found) >= 44 and {k[0]: v for k, v in found.items()}[52] == "en"
    assert [found[k] for k in ((50, 0.0), (51, 0.0), (None, 0.0))] == ["und"] * 3
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, labels))
    assert scored.columns == [*docs.columns, "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in scored.collect()) and scored.count() == 45
    none = docs.limit(0)
    assert quality.score(none, quality.fit(none, labels.limit(0))).count() == 0
    assert language.identify(docs, language.fit(none)).filter("lang_pred <> 'und'").count() == 0


def test_codewords_differ_in_many_bits():
    for n in range(2, 40):
        codes = language.codewords(n)
        apart = (codes[:, None] != codes).sum(axis=2)[~np.eye(n, dtype=bool)].min()
        assert apart >= (codes.shape[1] / 4 if n > 5 else 2 ** (n - 2))


def test_votes_equal_a_plain_search():
    """Every text against every labelled vector, one by one."""
    rng = np.random.default_rng(5)
    counts = rng.poisson(0.5, (40, 30)).astype(np.float32)
    counts[0] = 0
    labels = (np.arange(25) % 3 == 0).astype(np.float32)
    model = quality.QualityModel(np.ones(30, np.float32), rng.normal(size=(30, 8)), np.zeros(0), labels, 1 + labels, 0.4)
    model.vectors = model.place(counts[:25])
    latent = [[sum(math.log1p(c) * a for c, a in zip(row, axis)) for axis in model.axes.T] for row in counts]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / max(math.hypot(*a) * math.hypot(*b), 1e-9)
    for row, got in zip(latent, model.scores(counts)):
        near = sorted(((cosine(row, latent[i]), i) for i in range(25)), reverse=True)[: quality.NEIGHBOURS]
        votes = [(max(c, 0) ** quality.SHARPNESS * (1 + labels[i]), labels[i]) for c, i in near]
        total = sum(v for v, _ in votes)
        want = sum(v * label for v, label in votes) / total if total > 1e-6 else 0.4
        assert math.isclose(got, want, rel_tol=1e-4, abs_tol=1e-6)


def test_decoding_equals_plain_losses():
    rng = np.random.default_rng(6)
    codes = language.codewords(7)
    weights = rng.random(codes.shape[1])
    model = language.LanguageModel(list("abcdefg"), codes, rng.normal(size=(21, codes.shape[1])), weights / weights.sum())
    counts = rng.poisson(1.0, (30, 20)).astype(float)
    for row, got in zip(counts, model.scores(counts)):
        size = math.sqrt(sum(row)) or 1
        margins = [sum(math.sqrt(c) / size * w for c, w in zip(row, bit)) + bit[-1] for bit in model.classifiers.T]
        losses = [sum(r * max(0, 1 - m * b) for r, m, b in zip(model.reliability, margins, code)) for code in codes]
        odds = [math.exp(-language.SHARPNESS * loss) for loss in losses]
        assert np.allclose(got, np.array(odds) / sum(odds)) and got.argmax() == np.argmin(losses)
