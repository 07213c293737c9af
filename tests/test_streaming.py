"""Streaming jobs survive stops and restarts and end equal to the batch answer."""

import os

import pytest

from shelfwise.operators import prepare as P
from shelfwise.operators import stats as T
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_book_ratings, read_rating_lines
from shelfwise.streaming import ingest as I
from shelfwise.streaming import sessions as R


def _split_into_files(df, folder, name, parts):
    """Write ``df`` as ``parts`` separate Parquet files named ``<name>-<i>.parquet``."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        tmp = f"{folder}/_w{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}-{i}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def lines_dir(spark, data_root):
    folder = new_work_dir(spark, "stream-input").removeprefix("file:")
    _split_into_files(read_rating_lines(spark, os.path.join(data_root, "sf0.001")), folder, "rating_lines", 4)
    return folder


def test_clean_lines_with_restart(spark, data_root, lines_dir):
    root = new_work_dir(spark, "stream-out")
    args = (f"{root}/clean", f"{root}/quarantine", f"{root}/_cp")
    for _ in range(2):  # the second run finds nothing new and must not duplicate
        q = I.start_clean_rating_lines(I.rating_lines_stream(spark, lines_dir, 1), *args)
        q.awaitTermination()
    got = I.read_batches(spark, f"{root}/clean", I.CLEAN_SCHEMA)
    lines = read_rating_lines(spark, os.path.join(data_root, "sf0.001"))
    want = P.explicit_ratings(P.coerce_rating_lines(lines)).select("seq", "user_id", "isbn", "rating")
    assert _rows(got) == _rows(want)
    quarantined = I.read_batches(spark, f"{root}/quarantine", I.REJECTED_SCHEMA)
    assert _rows(quarantined) == _rows(P.rejected_rating_lines(lines))


def test_counts_over_several_batches(spark, data_root, lines_dir):
    root = new_work_dir(spark, "stream-out")
    q = I.start_book_rating_counts(I.rating_lines_stream(spark, lines_dir, 1), f"{root}/c", f"{root}/_cp")
    q.awaitTermination()
    assert q.lastProgress is not None
    lines = read_rating_lines(spark, os.path.join(data_root, "sf0.001"))
    want = P.book_rating_counts(P.explicit_ratings(P.coerce_rating_lines(lines)))
    assert _rows(I.read_book_rating_counts(spark, f"{root}/c")) == _rows(want)


def test_incremental_book_stats(spark, data_root):
    ratings = read_book_ratings(spark, os.path.join(data_root, "sf0.001"))
    folder = new_work_dir(spark, "stream-input").removeprefix("file:")
    _split_into_files(ratings, folder, "book_ratings", 3)
    root = new_work_dir(spark, "stream-out")
    q = I.start_incremental_book_stats(I.book_ratings_stream(spark, folder, 1), f"{root}/s", f"{root}/_cp")
    q.awaitTermination()
    got = [(a, b, c, round(d, 9) if d is not None else None) for a, b, c, d in _rows(I.read_book_stats(spark, f"{root}/s"))]
    want = [(a, b, c, round(d, 9) if d is not None else None) for a, b, c, d in _rows(T.book_stats(ratings))]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_book_stats_are_published_after_every_batch(spark, data_root, monkeypatch):
    ratings = read_book_ratings(spark, os.path.join(data_root, "sf0.001"))
    folder = new_work_dir(spark, "stream-input").removeprefix("file:")
    _split_into_files(ratings, folder, "book_ratings", 3)
    root, groups, publish = new_work_dir(spark, "stream-out"), [], I.publish_book_stats

    def checked(session, stats, table, batch_id):
        publish(session, stats, table, batch_id)
        stored = I.read_published_book_stats(session, table)
        groups.append(stored.count())
        assert stored.select("book_id", "title").distinct().count() == groups[-1]

    monkeypatch.setattr(I, "publish_book_stats", checked)
    I.start_incremental_book_stats(I.book_ratings_stream(spark, folder, 1), f"{root}/s", f"{root}/_cp",
                                   table=f"{root}/published").awaitTermination()
    assert len(groups) == 3 and groups == sorted(groups)
    assert _rows(I.read_published_book_stats(spark, f"{root}/published")) == _rows(I.read_book_stats(spark, f"{root}/s"))


def test_incremental_book_stats_resumes_after_restart(spark, data_root):
    ratings = read_book_ratings(spark, os.path.join(data_root, "odd"))
    first, second = ratings.randomSplit([0.5, 0.5], seed=3)
    folder = new_work_dir(spark, "stream-input").removeprefix("file:")
    _split_into_files(first, folder, "book_ratings-a", 2)
    root = new_work_dir(spark, "stream-out")
    args = (f"{root}/s", f"{root}/_cp")
    I.start_incremental_book_stats(I.book_ratings_stream(spark, folder, 1), *args).awaitTermination()
    _split_into_files(second, folder, "book_ratings-b", 2)  # new files arrive while the job is stopped
    I.start_incremental_book_stats(I.book_ratings_stream(spark, folder, 1), *args).awaitTermination()
    I.start_incremental_book_stats(I.book_ratings_stream(spark, folder, 1), *args).awaitTermination()

    def rounded(df):
        return sorted(((a, b, c, None if d is None else round(d, 9)) for a, b, c, d in df.collect()), key=str)

    assert rounded(I.read_book_stats(spark, f"{root}/s")) == rounded(T.book_stats(ratings))


def test_daily_counts_take_late_lines_in_later_batches(spark, data_root, lines_dir):
    from pyspark.sql import functions as F

    root = new_work_dir(spark, "stream-out")
    I.start_daily_rating_counts(I.rating_lines_stream(spark, lines_dir, 1), f"{root}/d", f"{root}/_cp").awaitTermination()
    lines = read_rating_lines(spark, os.path.join(data_root, "sf0.001"))
    explicit = P.explicit_ratings(P.coerce_rating_lines(lines)).where(F.col("rated_at").isNotNull())
    want = explicit.groupBy(I.utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))

    def rounded(df):
        return sorted((a, b, c, round(d, 9)) for a, b, c, d in df.collect())

    assert rounded(I.read_daily_rating_counts(spark, f"{root}/d")) == rounded(want)


def test_sessions_over_late_lines_full_batches_and_restarts(spark, data_root, lines_dir, monkeypatch):
    """Lines come in random order over several batches and a restart; the sessions equal those of all lines at once."""
    monkeypatch.setattr(R, "SNAPSHOT_EVERY", 2)
    root = new_work_dir(spark, "stream-out")
    folder = new_work_dir(spark, "stream-input").removeprefix("file:")
    os.makedirs(folder)
    names = sorted(n for n in os.listdir(lines_dir) if n.endswith(".parquet"))
    for arrived in (names[:3], names[3:], []):
        for name in arrived:
            os.link(os.path.join(lines_dir, name), os.path.join(folder, name))
        R.start_reading_sessions(I.rating_lines_stream(spark, folder, 1), root, f"{root}/_cp").awaitTermination()
    lines = P.coerce_rating_lines(read_rating_lines(spark, os.path.join(data_root, "sf0.001")))
    want = R.sessions_of(R.rating_cells(P.explicit_ratings(lines)))
    assert _rows(R.read_reading_sessions(spark, root)) == _rows(want)


def test_a_late_line_joins_two_sessions(spark, tmp_path):
    """Made-up lines: exactly seven days apart is one session, a moment more is two."""
    root, folder = new_work_dir(spark, "stream-out"), str(tmp_path)
    batches = [["2024-01-01 10:00:00", "2024-01-08 10:00:00", "2024-01-15 10:00:00.000001"], ["2024-01-12 00:00:00"]]
    for n, times in enumerate(batches):
        rows = [(10 * n + i, "7", f"isbn-{i}", "5") for i in range(len(times))]
        lines = spark.createDataFrame([(*r, t) for r, t in zip(rows, times)], "seq bigint, user_id string, isbn string, rating string, at string")
        part = lines.selectExpr("seq", "user_id", "isbn", "rating", "CAST(at AS TIMESTAMP) AS rated_at").coalesce(1)
        part.write.parquet(f"{folder}/rating_lines-{n}.parquet")
        stream = I.rating_lines_stream(spark, folder)
        R.start_reading_sessions(stream, root, f"{root}/_cp").awaitTermination()
        found = sorted((r.n_lines, r.n_isbns) for r in R.read_reading_sessions(spark, root).collect())
        assert found == ([(1, 1), (2, 2)] if n == 0 else [(4, 3)])


@pytest.mark.parametrize("job, batch", [
    ("stream_clean_rating_lines", lambda s, f: P.explicit_ratings(P.coerce_rating_lines(read_rating_lines(s, f))).drop("rated_at")),
    ("stream_book_rating_counts", lambda s, f: P.book_rating_counts(P.explicit_ratings(P.coerce_rating_lines(read_rating_lines(s, f))))),
    ("incremental_book_stats", lambda s, f: T.book_stats(read_book_ratings(s, f)))])
def test_tables_stored_as_folders(spark, data_root, monkeypatch, job, batch):
    from shelfwise.plans import streams

    monkeypatch.setattr(I, "SNAPSHOT_EVERY", 2)
    folder = new_work_dir(spark, "folder-tables")
    for name in ("rating_lines", "book_ratings"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.repartition(5).write.parquet(f"{folder}/{name}.parquet")

    def rounded(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)
    assert rounded(getattr(streams, job)(spark, folder, files_per_batch=1)) == rounded(batch(spark, folder))
