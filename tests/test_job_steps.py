"""Side effects the jobs promise: files written, folders refused."""

from __future__ import annotations

import os

import pytest

from cartrec.plans import cart_jobs, rating_jobs


def part_files(path):
    return [f for f in os.listdir(path) if f.startswith("part-")]


def test_text_export_writes_one_headerless_file(spark, sf_small, scratch):
    out = os.path.join(scratch, "export")
    lines = cart_jobs.cart_facts_text_export_job(spark, sf_small, path=out)
    files = part_files(out)
    assert len(files) == 1
    text = open(os.path.join(out, files[0]), encoding="utf-8").read().splitlines()
    assert sorted(text) == sorted(r.line for r in lines.collect())
    assert all(line.count(",") == 6 for line in text)


def test_history_export_refuses_an_existing_folder(spark, sf_small, scratch):
    out = os.path.join(scratch, "history")
    got = cart_jobs.user_cart_history_job(spark, sf_small, path=out)
    assert got.count() == len(
        [x for f in part_files(out) for x in open(os.path.join(out, f)).read().splitlines()]
    )
    with pytest.raises(Exception):
        cart_jobs.user_cart_history_job(spark, sf_small, path=out)


def test_recommender_exports_factor_folders(spark, sf_small, scratch):
    out = os.path.join(scratch, "factors")
    top = rating_jobs.implicit_als_recommend_job(spark, sf_small, out_dir=out, blocks=2)
    assert top.count() == 10
    for folder in ("userFeatures", "productFeatures"):
        assert part_files(os.path.join(out, folder))


def test_evaluation_saves_model_and_refuses_existing_path(spark, sf_small, scratch):
    path = os.path.join(scratch, "model")
    mse = rating_jobs.explicit_als_train_evaluate_job(spark, sf_small, model_path=path).first().mse
    assert mse >= 0 and os.path.isdir(os.path.join(path, "metadata"))
    with pytest.raises(Exception):
        rating_jobs.explicit_als_train_evaluate_job(spark, sf_small, model_path=path)
