"""ALS training properties, scoring, top-n order, export and persistence.

The model is trained once per module on the sf0.01 rating lines."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartrec.operators import recommend as rec
from cartrec.plans import rating_jobs
from cartrec.sources.files import parse_ratings


@pytest.fixture(scope="module")
def ratings(spark, sf_mid):
    return rating_jobs.ratings(spark, sf_mid).persist()


@pytest.fixture(scope="module")
def local_ratings(ratings):
    pdf = ratings.toPandas()
    return pdf


@pytest.fixture(scope="module")
def explicit(ratings):
    return rec.als_explicit(ratings)


@pytest.fixture(scope="module")
def implicit(ratings):
    return rec.als_implicit(ratings)


def factors(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


def test_explicit_user_vectors_solve_normal_equations(explicit, local_ratings):
    users, items = factors(explicit.userFactors), factors(explicit.itemFactors)
    assert set(users) == set(local_ratings.user) and set(items) == set(local_ratings.item)
    worst = 0.0
    for user, grp in local_ratings.groupby("user"):
        v = np.stack([items[i] for i in grp.item])
        a = v.T @ v + 0.01 * len(grp) * np.eye(v.shape[1])
        b = (grp.rating.to_numpy()[:, None] * v).sum(axis=0)
        worst = max(worst, np.linalg.norm(a @ users[user] - b) / np.linalg.norm(b))
    assert worst < 1e-5


def test_implicit_user_vectors_solve_normal_equations(implicit, local_ratings):
    users, items = factors(implicit.userFactors), factors(implicit.itemFactors)
    ids = sorted(items)
    y = np.stack([items[i] for i in ids])
    yty = y.T @ y
    worst = 0.0
    for user, grp in local_ratings.groupby("user"):
        v = np.stack([items[i] for i in grp.item])
        r = grp.rating.to_numpy()
        a = yty + (v.T * r) @ v + 0.01 * len(grp) * np.eye(v.shape[1])
        b = ((1 + r)[:, None] * v).sum(axis=0)
        worst = max(worst, np.linalg.norm(a @ users[user] - b) / np.linalg.norm(b))
    assert worst < 1e-5


def test_factor_tables_one_row_per_id(explicit, ratings):
    tab = rec.factor_tables(explicit)
    assert tab.groupBy("side", "id").count().where("count > 1").count() == 0
    assert tab.where("side = 'user'").count() == ratings.select("user").distinct().count()
    assert {len(r.features) for r in tab.select("features").collect()} == {10}


def test_same_settings_give_same_factors(ratings, explicit):
    again = rec.als_explicit(ratings)
    assert factors(again.userFactors).keys() == factors(explicit.userFactors).keys()
    a, b = factors(again.userFactors), factors(explicit.userFactors)
    assert all(np.array_equal(a[k], b[k]) for k in a)


def test_scores_are_dot_products_and_unknown_ids_drop(spark, explicit, local_ratings):
    pairs = spark.createDataFrame(
        [(int(local_ratings.user[0]), int(local_ratings.item[0])), (int(local_ratings.user[0]), int(local_ratings.item[0])), (-1, int(local_ratings.item[0]))],
        "user int, item int",
    )
    got = rec.model_scores(explicit, pairs).collect()
    assert len(got) == 1
    u, v = factors(explicit.userFactors)[got[0].user], factors(explicit.itemFactors)[got[0].item]
    assert abs(got[0].prediction - float(u @ v)) <= 1e-9 * max(1.0, abs(float(u @ v)))
    via_model = explicit.transform(pairs.limit(1)).first().prediction
    assert abs(via_model - got[0].prediction) <= 1e-5 * max(1.0, abs(got[0].prediction))


def test_training_error_counts_each_line_once(spark, ratings, explicit, local_ratings):
    paired = rec.join_predictions(ratings, rec.model_scores(explicit, ratings))
    assert paired.count() == len(local_ratings) == rec.score_lines(ratings, explicit.userFactors, explicit.itemFactors).count()
    mse = rec.mean_squared_error(paired).first().mse
    by_pairs = rec.training_error(explicit.userFactors, explicit.itemFactors, ratings).first().mse
    unrolled = rec.training_error(explicit.userFactors, explicit.itemFactors, ratings, explicit.rank).first().mse
    assert abs(by_pairs - mse) <= 1e-9 * mse and abs(unrolled - mse) <= 1e-9 * mse
    users, items = factors(explicit.userFactors), factors(explicit.itemFactors)
    pred = np.array([users[u] @ items[i] for u, i in zip(local_ratings.user, local_ratings.item)])
    want = float(np.mean((local_ratings.rating.to_numpy() - pred) ** 2))
    assert abs(mse - want) <= 1e-6 * want
    assert mse < float(np.var(local_ratings.rating.to_numpy()))


def test_top_n_order_ties_and_unknown_user(spark, implicit, local_ratings):
    user = int(local_ratings.user.value_counts().sort_index().idxmax())
    users = spark.createDataFrame([(user,), (-5,)], "user int")
    top = rec.recommend_top_n(implicit, users, 10).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11)) and {r.user for r in top} == {user}
    uvec = factors(implicit.userFactors)[user]
    items = factors(implicit.itemFactors)
    scores = sorted(((-float(np.float32(uvec @ v)), i) for i, v in items.items()))
    assert [r.item for r in top] == [i for _, i in scores[:10]]
    for r in top:
        assert abs(r.score - float(uvec @ items[r.item])) <= 1e-5 * max(1.0, abs(r.score))


def test_top_n_beyond_item_count_returns_all_items(spark):
    small = parse_ratings(spark.createDataFrame([("1::10::5",), ("1::11::1",), ("2::10::1",), ("2::12::5",)], "line string"))
    model = rec.als_implicit(small, rank=2, iterations=3)
    got = rec.recommend_all(model, 10).collect()
    assert sorted((r.user, r.rank) for r in got) == [(u, k) for u in (1, 2) for k in (1, 2, 3)]


def test_most_active_user_ties_to_smaller_id(spark):
    df = spark.createDataFrame([(5, 1, 1.0), (5, 2, 1.0), (3, 1, 1.0), (3, 3, 1.0), (9, 1, 1.0)], "user int, item int, rating double")
    assert rec.most_active_user(df).first().user == 3


def test_save_load_round_trip_and_refusal(spark, explicit, scratch):
    path = os.path.join(scratch, "model")
    loaded = rec.model_round_trip(explicit, path)
    a = sorted((r.side, r.id, list(r.features)) for r in rec.factor_tables(explicit).collect())
    b = sorted((r.side, r.id, list(r.features)) for r in rec.factor_tables(loaded).collect())
    assert a == b
    with pytest.raises(Exception):
        rec.save_model(explicit, path)


def test_exported_factor_lines_parse_back(spark, implicit, scratch):
    users_path, items_path = rec.export_factors(implicit, os.path.join(scratch, "f"))
    assert users_path.endswith("userFeatures") and items_path.endswith("productFeatures")
    lines = [r.value for r in spark.read.text(users_path).collect()]
    parsed = {}
    for line in lines:
        head, body = line.split(",", 1)
        parsed[int(head)] = np.array([float(x) for x in body[1:-1].split(", ")], dtype=np.float32)
    want = {k: v.astype(np.float32) for k, v in factors(implicit.userFactors).items()}
    assert parsed.keys() == want.keys()
    assert all(np.array_equal(parsed[k], want[k]) for k in want)


def test_rank_sweep_rows(spark, sf_mid):
    df = rating_jobs.als_rank_sweep_job(spark, sf_mid, ranks=(5, 10), regs=(0.01, 0.1))
    rows = df.collect()
    assert sorted((r.rank, r.reg) for r in rows) == [(5, 0.01), (5, 0.1), (10, 0.01), (10, 0.1)]
    var = rating_jobs.ratings(spark, sf_mid).agg(F.var_pop("rating")).first()[0]
    assert all(r.mse < var for r in rows)


def test_ties_longer_than_the_spare_candidates_go_to_smaller_items(spark):
    # Made-up ratings: items 100-130 are rated only by user 1, all with 1.0,
    # so their vectors and every user's scores for them are identical.
    rows = [(1, i, 1.0) for i in range(100, 131)]
    rows += [(u, i, float(1 + (u * i) % 5)) for u in range(2, 12) for i in range(1, 9)]
    rows += [(1, 1, 2.0), (2, 100, 1.0)]
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    model = rec.als_implicit(ratings, rank=4, iterations=5)
    users, items = factors(model.userFactors), factors(model.itemFactors)
    got = rec.recommend_all(model, 10).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user, []).append((r.rank, r.item))
    vecs = {i: v.astype(np.float32) for i, v in items.items()}
    for user, ranked in by_user.items():
        u = users[user].astype(np.float32)
        scores = sorted((-float(np.dot(u, v)), i) for i, v in vecs.items())
        assert [i for _, i in sorted(ranked)] == [i for _, i in scores[:10]], user
    tied = [i for i in range(101, 131)]
    assert any(set(i for _, i in ranked) & set(tied) for ranked in by_user.values())
