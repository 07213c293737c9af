"""Recommend to users who joined after the model was fitted, without fitting again.

A newcomer's factors are those that the model would give the user while the
book factors stay as they are: the non-negative solution of a regularized
least-squares problem over the user's own ratings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.model import als_input, recommend_all
from shelfwise.session import cut_lineage

TOLERANCE = 1e-10


def solve_nonnegative(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each row the ``x >= 0`` that minimizes ``x·gram·x - 2·target·x``, by coordinate descent.

    ``gram`` is positive definite. Each problem stops when it has settled, so
    its solution does not depend on the others.
    """
    x = np.zeros_like(target)
    open_ = np.arange(len(x))
    while len(open_):
        a, b, now = gram[open_], target[open_], x[open_]
        for j in range(x.shape[1]):
            slope = b[:, j] - (a[:, j] * now).sum(1)
            now[:, j] = np.maximum(0, now[:, j] + slope / a[:, j, j])
        moved = np.abs(now - x[open_]).max(1) > TOLERANCE * np.maximum(1, now.max(1))
        x[open_] = now
        open_ = open_[moved]
    return x


def newcomer_factors(model: ALSModel, ratings: DataFrame, reg: float = 0.1) -> DataFrame:
    """``id, features`` for every user with a rating of a book that ``model`` knows.

    With ``n`` such ratings, repeats counted, the features minimize the
    squared error over them plus ``reg * n`` times their squared length.
    Ratings are merged per user and book first, so a user has at most one row
    per book; the rows of a user are added up as they stream by.
    """
    size = model.rank
    books = model.itemFactors.select(F.col("id").alias("book_id"), "features")
    merged = als_input(ratings).groupBy("user_id", "book_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    rows = merged.join(books, "book_id").select("user_id", "book_id", "n", "total", "features")

    def solved(users: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        gram = sums[:, :size * size].reshape(-1, size, size) + reg * sums[:, -1, None, None] * np.eye(size)
        x = solve_nonnegative(gram, sums[:, size * size:-1]).astype(np.float32)
        return pa.RecordBatch.from_arrays([pa.array(users, pa.int32()), pa.array(list(x), pa.list_(pa.float32()))],
                                          ["id", "features"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users, sums = np.zeros(0, np.int32), np.zeros((0, size * size + size + 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            n, total = (batch.column(c).to_numpy()[:, None] for c in ("n", "total"))
            book = batch.column("features").flatten().to_numpy().reshape(-1, size).astype(float)
            squares = (n * book)[:, :, None] * book[:, None, :]
            users = np.concatenate([users, batch.column("user_id").to_numpy()])
            sums = np.concatenate([sums, np.hstack([squares.reshape(len(book), -1), total * book, n])])
            starts = np.flatnonzero(np.append(True, np.diff(users) != 0))
            users, sums = users[starts], np.add.reduceat(sums, starts)
            # The last user may go on in the next batch.
            yield solved(users[:-1], sums[:-1])
            users, sums = users[-1:], sums[-1:]
        yield solved(users, sums)

    ordered = rows.repartition("user_id").sortWithinPartitions("user_id", "book_id")
    return ordered.mapInArrow(run, "id int, features array<float>")


def recommend_to_newcomers(model: ALSModel, ratings: DataFrame, k: int = 10, reg: float = 0.1) -> DataFrame:
    """Top ``k`` books for the users of ``ratings``, whom ``model`` does not know: ``user_id, rank, book_id, score``.

    Users without a rating of a known book get no list.
    """
    users = cut_lineage(newcomer_factors(model, ratings, reg))
    extended = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.recommendation.ALSModel", model.uid, model.rank, users._jdf, model.itemFactors._jdf)
    return recommend_all(ALSModel(extended.setUserCol("user_id").setItemCol("book_id")), k)
