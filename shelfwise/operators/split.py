"""Train/test splits of the prepared ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scores import holdout_bucket

COMPLETE = ("user_id", "book_id", "rating")


def complete_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a user, a book and a rating; the only rows a model can use."""
    return ratings.dropna(subset=list(COMPLETE))


def hash_split(ratings: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Label every complete row 'train' or 'test' by ``holdout_bucket``.

    Reproducible on any partitioning and row order; all rows of one
    (user, book) pair fall on the same side. A row is 'test' when its bucket
    is at least ``round(100 * train_share)``.
    """
    cut = int(round(100 * train_share))
    bucket = holdout_bucket("user_id", "book_id", seed)
    return complete_ratings(ratings).withColumn("split", F.when(bucket >= cut, "test").otherwise("train"))


def random_split(ratings: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Label rows with Spark's seeded ``randomSplit``.

    The same seed on the same input layout gives the same split; a different
    partitioning may not. Repeated (user, book) pairs can land on both sides.
    """
    train, test = complete_ratings(ratings).randomSplit([train_share, 1.0 - train_share], seed=seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def side(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("split") == name).drop("split")
