"""Jobs that work from what an earlier run has stored."""

import os

import pytest
from pyspark.errors import AnalysisException

from shelfwise.operators import model as ML
from shelfwise.plans import training
from shelfwise.session import new_work_dir
from shelfwise.sources.csv import read_recs_csv, write_recs_csv
from shelfwise.sources.tables import read_book_ratings, read_rec_requests


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stored_lists_answer_the_request_log(spark, folder):
    """The stored file is made up: repeated rows, ties, a missing title and a user whom nobody asks for."""
    asked = sorted({r.user_id for r in read_rec_requests(spark, folder).where("user_id IS NOT NULL").collect()})[:2]
    stored = [(asked[0], 3, 6.0, "c"), (asked[0], 3, 6.0, "c"), (asked[0], 2, 6.0, None), (asked[0], 9, 8.0, "x"), (asked[1], 1, 5.99, "a"),
              (-7, 1, 9.0, "a")]
    path = new_work_dir(spark, "recs")
    write_recs_csv(spark.createDataFrame(stored, "user_id bigint, book_id bigint, score float, title string"), path)
    found = training.serve_stored_recommendations(spark, folder, path).collect()
    raters = {}
    for r in read_book_ratings(spark, folder).where("title IS NOT NULL").collect():
        raters.setdefault(r.book_id, {}).setdefault(r.title, set()).add(r.user_id)
    most = {book: max(map(len, groups.values())) for book, groups in raters.items()}
    assert sorted((r.user_id, r.rank, r.book_id, r.title, r.rated_by_users, r.band) for r in found) == sorted([
        (asked[0], 1, 9, "x", most.get(9, 0), "green"), (asked[0], 2, 2, None, most.get(2, 0), "yellow"),
        (asked[0], 3, 3, "c", most.get(3, 0), "yellow"), (asked[1], 1, 1, "a", most.get(1, 0), "red")])
    missing = new_work_dir(spark, "nothing")
    with pytest.raises(AnalysisException, match=os.path.basename(missing)):
        training.serve_stored_recommendations(spark, folder, missing).collect()


def test_saved_model_gives_the_lists_it_gave_before(spark, folder, monkeypatch):
    fitted = training.fit_on_train(read_book_ratings(spark, folder))
    saved, output = new_work_dir(spark, "model"), new_work_dir(spark, "recs")
    ML.save_model(fitted.model, saved)
    before = sorted(tuple(r) for r in ML.recommend_all(fitted.model, 10).select("user_id", "rank", "book_id", "score").collect())
    monkeypatch.setattr(ML, "fit_als", None)
    for _ in range(2):
        lists = training.recommend_from_saved_model(spark, folder, saved, output=output)
        assert sorted(tuple(r)[:4] for r in lists.collect()) == before
        written = sorted((r.user_id, r.book_id, r.title) for r in read_recs_csv(spark, output).collect())
        assert written == sorted((r.user_id, r.book_id, r.title) for r in lists.collect())
    missing = new_work_dir(spark, "no-model")
    with pytest.raises(Exception, match=os.path.basename(missing)):
        training.recommend_from_saved_model(spark, folder, missing)
