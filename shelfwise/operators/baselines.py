"""Plain predictions that a trained model has to beat: averages and a bestseller list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.prepare import distinct_keys
from shelfwise.session import cut_lineage


def average_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row ``n_scored, global_rmse, book_rmse`` over test rows whose user and book are in ``train``.

    Every rating is predicted by the mean of all train rows, and by the mean
    of its book's. Without such rows the errors are NULL.
    """
    rating = F.col("rating").cast("double")
    mean = F.lit(train.agg(F.avg(rating)).first()[0]).cast("double")
    books = cut_lineage(train.groupBy("book_id").agg(F.avg(rating).alias("book_mean")))
    users = cut_lineage(distinct_keys(train, "user_id"))
    scored = test.join(users, "user_id", "left_semi").join(books, "book_id")
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg((rating - mean) * (rating - mean))).alias("global_rmse"),
        F.sqrt(F.avg((rating - F.col("book_mean")) * (rating - F.col("book_mean")))).alias("book_rmse"),
    )


def bestseller_lists(train: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, book_id``: the ``k`` books with the most distinct train users, the same for every user."""
    raters = train.groupBy("book_id").agg(F.countDistinct("user_id").alias("n"))
    best = [row["book_id"] for row in raters.orderBy(F.desc("n"), "book_id").limit(k).collect()]
    books = F.array(*map(F.lit, best)).cast("array<bigint>")
    return users.select("user_id", F.posexplode(books).alias("at", "book_id")).select(
        "user_id", (F.col("at") + 1).alias("rank"), "book_id")
