"""Users who joined after fitting, model tuning, baselines and searches followed by ratings."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.scores import user_bucket
from shelfwise.operators import baselines, model, newcomers, search
from shelfwise.plans import training
from shelfwise.sources.tables import read_book_ratings


def test_nonnegative_solution_is_optimal():
    rng = np.random.default_rng(5)
    books = rng.random((6, 30, 8))
    gram = books.transpose(0, 2, 1) @ books + 3 * np.eye(8)
    target = rng.normal(0, 20, (6, 8))
    x = newcomers.solve_nonnegative(gram, target)
    slope = np.einsum("nij,nj->ni", gram, x) - target
    assert (x >= 0).all() and (x == 0).any() and (x > 0).any()
    assert np.abs(slope[x > 0]).max() < 1e-6 and slope[x == 0].min() > -1e-6


def test_newcomers_get_what_their_own_ratings_give(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ratings = read_book_ratings(spark, folder).dropna(subset=["user_id", "book_id", "rating"])
    new = user_bucket("user_id") >= 80
    fitted = model.fit_als(ratings.where(~new))
    books = {r.id: np.array(r.features) for r in fitted.itemFactors.collect()}
    mine = ratings.where(new).collect()
    lists = newcomers.recommend_to_newcomers(fitted, ratings.where(new)).collect()
    assert {r.user_id for r in lists} == {r.user_id for r in mine if r.book_id in books}
    for user in sorted({r.user_id for r in lists})[:5]:
        rows = [(books[r.book_id], r.rating) for r in mine if r.user_id == user and r.book_id in books]
        b, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        x = newcomers.solve_nonnegative((b.T @ b + 0.1 * len(y) * np.eye(20))[None], (b.T @ y)[None])[0]
        best = sorted((-float(x @ f) for f in books.values()))[:10]
        assert [r.score for r in sorted(lists, key=lambda r: r["rank"]) if r.user_id == user] == pytest.approx(
            [-s for s in best], abs=1e-3)
    alone = newcomers.recommend_to_newcomers(fitted, ratings.where(F.col("user_id") == lists[0].user_id)).collect()
    assert sorted(alone) == sorted(r for r in lists if r.user_id == lists[0].user_id)


def test_newcomer_without_known_books_gets_no_list(spark):
    rows = [(u, b, float(1 + (u * b) % 10), "t") for u in range(1, 6) for b in range(1, 6)]
    fitted = model.fit_als(spark.createDataFrame(rows, "user_id bigint, book_id bigint, rating float, title string"))
    new = spark.createDataFrame([(90, 77, 5.0), (91, 2, None), (92, 2, 9.0), (92, 2, 7.0)],
                                "user_id bigint, book_id bigint, rating float")
    lists = newcomers.recommend_to_newcomers(fitted, new).collect()
    assert {r.user_id for r in lists} == {92} and len(lists) == 5
    assert newcomers.recommend_to_newcomers(fitted, new.limit(0)).count() == 0


def test_tuning_picks_the_smallest_validation_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = training.tune_factor_model(spark, folder, ranks=(10, 20), regs=(0.1, 0.2)).collect()
    assert len(rows) == 4 and len({r.n_scored for r in rows}) == 1
    (best,) = [r for r in rows if r.chosen]
    assert best.rmse == min(r.rmse for r in rows) and best.test_rmse > 0
    assert all(r.test_rmse is None for r in rows if not r.chosen)


def test_baselines_by_hand(spark):
    schema = "user_id bigint, book_id bigint, rating float"
    train = spark.createDataFrame([(1, 1, 4.0), (1, 1, 4.0), (2, 1, 7.0), (2, 2, 9.0), (1, 3, 6.0)], schema)
    test = spark.createDataFrame([(1, 2, 8.0), (1, 1, 6.0), (3, 1, 1.0), (1, 9, 1.0)], schema)
    row = baselines.average_errors(train, test).first()
    assert row.n_scored == 2
    assert row.global_rmse == pytest.approx(2 ** 0.5) and row.book_rmse == pytest.approx(1.0)
    lists = baselines.bestseller_lists(train, test.select("user_id").distinct(), 2).collect()
    assert sorted(map(tuple, lists)) == [(u, n, n) for u in (1, 3) for n in (1, 2)]
    empty = baselines.average_errors(train.limit(0), test).first()
    assert empty.n_scored == 0 and empty.global_rmse is None and empty.book_rmse is None


def test_searches_followed_by_ratings_by_hand(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    searches = spark.createDataFrame(
        [(1, " HARBOR ", day(5)), (2, "(", day(1)), (3, None, day(1)), (4, "é.*t", day(1)), (5, "harbor", day(1)),
         (6, "harbor", None), (7, "harbor", day(1))], "search_id bigint, query string, searched_at timestamp")
    users = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7), (5, None), (6, 7)], "search_id bigint, user_id bigint")
    explicit = spark.createDataFrame(
        [(1, 7, "a", day(4)), (2, 7, "a", day(5)), (4, 7, "b", day(6)), (3, 7, "a", day(6)), (5, 7, "a", day(6)),
         (6, 7, "c", day(7)), (7, 7, "a", None), (8, 8, "a", day(9)), (9, 7, "zz", day(9))],
        "seq bigint, user_id bigint, isbn string, rated_at timestamp")
    titles = spark.createDataFrame([("a", "The Harbor"), ("b", "harbor II"), ("c", "L'ÉTÉ, tout")], "isbn string, title string")
    found = {r.search_id: tuple(r)[1:] for r in
             search.searches_followed_by_ratings(searches, users, explicit, titles).collect()}
    assert found == {1: (7, 3, 2, "a", day(6)), 4: (7, 1, 1, "c", day(7)), 6: (7, 0, 0, None, None)}


def test_a_search_meets_only_books_that_its_user_rated(spark, monkeypatch):
    """Made-up log: 50 searches of one user match 500 books, one of which that user has rated."""
    day = lambda n: dt.datetime(2024, 1, n)
    titles = spark.createDataFrame([(f"b{i}", "The Harbor") for i in range(500)], "isbn string, title string")
    searches = spark.createDataFrame([(n, "harbor", day(1)) for n in range(50)], "search_id bigint, query string, searched_at timestamp")
    users = spark.createDataFrame([(n, 7) for n in range(50)], "search_id bigint, user_id bigint")
    explicit = spark.createDataFrame([(1, 7, "b3", day(2)), (2, 8, "b4", day(2))], "seq bigint, user_id bigint, isbn string, rated_at timestamp")
    stored = []
    keep = search.cut_lineage
    monkeypatch.setattr(search, "cut_lineage", lambda df: stored.append(keep(df)) or stored[-1])
    found = search.searches_followed_by_ratings(searches, users, explicit, titles).collect()
    assert {tuple(r)[1:5] for r in found} == {(7, 1, 1, "b3")} and len(found) == 50
    # Only the titles themselves are that many, never the books matched by a search.
    assert sorted(df.count() for df in stored)[-2] <= 50
