"""Laws of the training jobs whose values depend on the fitted model."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import training
from shelfwise.sources.tables import read_book_ratings, read_rec_requests


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_random_split_is_complete_and_reproducible(spark, folder):
    a = training.holdout_split_random(spark, folder)
    b = training.holdout_split_random(spark, folder)
    complete = read_book_ratings(spark, folder).dropna(subset=["user_id", "book_id", "rating"])
    n = complete.count()
    assert a.count() == n
    assert sorted(map(tuple, a.drop("split").collect()), key=str) == sorted(map(tuple, complete.collect()), key=str)
    test = a.where(F.col("split") == "test").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_hash_split_keeps_pairs_together(spark, folder):
    split = training.holdout_split_hash(spark, folder)
    sides = split.groupBy("user_id", "book_id").agg(F.countDistinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0


def test_saved_model_scores_identically(spark, folder):
    rows = training.save_and_reload_model(spark, folder).collect()
    assert rows and all(r.prediction_fitted == r.prediction_loaded for r in rows)


def test_requested_users_get_their_full_lists(spark, folder):
    fitted = training.fit_on_train(read_book_ratings(spark, folder))
    from shelfwise.operators import model as ML
    from shelfwise.operators import recommendations as R

    users = R.requested_users(read_rec_requests(spark, folder)).join(
        fitted.train.select("user_id").distinct(), "user_id", "left_semi")
    some = ML.recommend_for(fitted.model, users, 10)
    every = ML.recommend_all(fitted.model, 10).join(users, "user_id", "left_semi")
    key = ["user_id", "book_id"]
    assert sorted(map(tuple, some.select(key).collect())) == sorted(map(tuple, every.select(key).collect()))


def test_learned_metrics_laws(spark, folder):
    r = training.learned_holdout_metrics(spark, folder).first()
    assert r.n_scored > 0 and r.mae <= r.rmse
    assert r.users > 0
    for m in (r.precision_at_k, r.recall_at_k, r.map, r.ndcg_at_k):
        assert 0.0 <= m <= 1.0


def test_titled_lists(spark, folder):
    recs = training.train_evaluate_recommend(spark, folder)
    ratings = read_book_ratings(spark, folder)
    rows = recs.collect()
    assert len({(r.user_id, r.book_id) for r in rows}) == len(rows)
    assert all(r.score >= 0 for r in rows)
    titles = {r.book_id: r.title for r in ratings.groupBy("book_id").agg(F.min("title").alias("title")).collect()}
    assert all(r.title == titles[r.book_id] for r in rows)
    train_users = {r.user_id for r in training.holdout_split_hash(spark, folder)
                   .where(F.col("split") == "train").select("user_id").distinct().collect()}
    assert {r.user_id for r in rows} == train_users


def test_recommendation_coverage_laws(spark, folder):
    r = training.recommendation_coverage(spark, folder).first()
    train = training.holdout_split_hash(spark, folder).where(F.col("split") == "train")
    assert r.users == train.select("user_id").distinct().count()
    assert r.books_available == train.select("book_id").distinct().count()
    assert 0 < r.books_recommended <= r.books_available
    assert r.coverage == pytest.approx(r.books_recommended / r.books_available)


def test_raw_to_recommendations(spark, data_root):
    folder = os.path.join(data_root, "odd")
    recs = training.raw_to_recommendations(spark, folder).collect()
    prepared = training.prepare_book_ratings(spark, folder)
    titles = {r.book_id: r.title for r in prepared.groupBy("book_id").agg(F.min("title").alias("title")).collect()}
    users = {r.user_id for r in prepared.select("user_id").distinct().collect()}
    assert recs
    assert len({(r.user_id, r.book_id) for r in recs}) == len(recs)
    assert {r.user_id for r in recs} <= users
    assert all(r.title == titles[r.book_id] and r.score >= 0 for r in recs)


def test_training_run_writes_metrics(spark, folder):
    from shelfwise.session import new_work_dir
    from shelfwise.sources.csv import read_csv_text

    out = new_work_dir(spark, "recs")
    run = training.train_evaluate_recommend_run(read_book_ratings(spark, folder), out)
    written = read_csv_text(spark, f"{out}-metrics").first()
    row = run.metrics.first()
    assert int(written["n_scored"]) == row.n_scored and int(written["users"]) == row.users
    assert float(written["rmse"]) == pytest.approx(row.rmse)
