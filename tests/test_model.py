"""Invariants of the factor model; its values depend on the solver, so no golden factors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import model as ML
from shelfwise.operators import split as SP
from shelfwise.sources.tables import read_book_ratings


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    return read_book_ratings(spark, os.path.join(data_root, "sf0.001")).cache()


@pytest.fixture(scope="module")
def fitted(ratings):
    split = SP.hash_split(ratings)
    train = SP.side(split, "train")
    return ML.fit_als(train), train, SP.side(split, "test")


def test_factors_are_nonnegative_and_complete(fitted):
    model, train, _ = fitted
    factors = ML.factor_table(model).collect()
    assert all(len(r.features) == 20 and min(r.features) >= 0 for r in factors)
    users = {r.id for r in factors if r.side == "user"}
    books = {r.id for r in factors if r.side == "book"}
    assert users == {r.user_id for r in train.select("user_id").distinct().collect()}
    assert books == {r.book_id for r in train.select("book_id").distinct().collect()}


def test_predictions_are_dot_products(fitted):
    model, train, test = fitted
    u = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    b = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    preds = ML.predict(model, test).collect()
    assert preds
    for r in preds:
        assert r.prediction == pytest.approx(float(u[r.user_id] @ b[r.book_id]), rel=1e-4, abs=1e-4)
    unseen = test.join(train.select("user_id").distinct(), "user_id", "left_anti").count()
    assert len(preds) <= test.count() - unseen


def test_top_k_equals_brute_force(fitted):
    model, _, _ = fitted
    u = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    b = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    recs = ML.recommend_all(model, 10).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(u)
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        scores = sorted((float(u[user] @ vec) for vec in b.values()), reverse=True)
        assert rows[-1].score == pytest.approx(scores[len(rows) - 1], rel=1e-4)
        assert all(rows[i].score >= rows[i + 1].score for i in range(len(rows) - 1))


def test_unrated_recommendations_exclude_rated(ratings):
    complete = SP.complete_ratings(ratings)
    model = ML.fit_als(complete, ML.AlsParams(max_iter=3))
    recs = ML.recommend_unrated(model, complete, 10)
    assert recs.join(complete, ["user_id", "book_id"]).count() == 0
    users = complete.select("user_id").distinct().count()
    assert recs.select("user_id").distinct().count() == users


def test_wide_ids_fail(spark):
    df = spark.createDataFrame([(3_000_000_000, 1, 5.0)], "user_id bigint, book_id bigint, rating float")
    with pytest.raises(Exception, match="32 bits"):
        ML.als_input(df).collect()


def test_planted_low_rank_is_recovered(spark, data_root):
    ratings = read_book_ratings(spark, os.path.join(data_root, "sf0.01"))
    planted = ratings.withColumn(
        "rating", (1 + (F.col("user_id") % 3 + 1) * (F.col("book_id") % 3 + 1)).cast("float"))
    split = SP.hash_split(planted)
    model = ML.fit_als(SP.side(split, "train"))
    preds = ML.predict(model, SP.side(split, "test"))
    rmse = preds.select(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    assert rmse < 0.5


def test_unrated_recommendations_equal_brute_force(ratings):
    complete = SP.complete_ratings(ratings)
    model = ML.fit_als(complete, ML.AlsParams(max_iter=3))
    # a pool of 1 forces several rounds for users with many rated books
    recs = ML.recommend_unrated(model, complete, 5, pool=1).collect()
    u = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    b = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    rated = {}
    for r in complete.select("user_id", "book_id").collect():
        rated.setdefault(r.user_id, set()).add(r.book_id)
    got = {}
    for r in recs:
        got.setdefault(r.user_id, []).append(r)
    for user, vec in u.items():
        scores = sorted((float(vec @ f) for book, f in b.items() if book not in rated[user]), reverse=True)
        rows = sorted(got.get(user, []), key=lambda r: r.rank)
        assert len(rows) == min(5, len(scores))
        for row, want in zip(rows, scores):
            assert row.score == pytest.approx(want, rel=1e-4, abs=1e-4)


def test_factors_fit_train_better_than_the_mean(fitted):
    model, train, _ = fitted
    preds = ML.predict(model, train)
    rmse = preds.select(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    mean = train.select(F.avg("rating")).first()[0]
    baseline = train.select(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < baseline


def test_tied_books_are_listed_by_id(spark):
    """Ratings of -1 drive a user's factors to zero, so every book ties for that user."""
    rows = [(1, b, -1.0) for b in range(1, 41)] + [(u, b, float(1 + (u * b) % 9)) for u in range(2, 12) for b in range(1, 41)]
    rows = [r for r in rows if r[0] != 1 or r[1] > 3]
    ratings = spark.createDataFrame(rows, "user_id bigint, book_id bigint, rating float")
    model = ML.fit_als(ratings, ML.AlsParams(max_iter=3))
    users = spark.createDataFrame([(1,), (2,), (99,)], "user_id bigint")
    books = lambda recs: [r.book_id for r in recs.where("user_id = 1").orderBy("rank").collect()]
    assert books(ML.recommend_all(model, 10)) == books(ML.recommend_for(model, users, 10)) == list(range(1, 11))
    assert books(ML.recommend_unrated(model, ratings, 10)) == [1, 2, 3]


def test_missing_model_is_named(spark):
    with pytest.raises(Exception, match="no-such-model"):
        ML.load_model("/tmp/no-such-model")
