"""Matrix-factorization recommender: fit, score, recommend, persist.

Fitting uses Spark's blocked alternating least squares. Ids are narrowed to
32-bit integers for the model; an id outside that range fails the job rather
than wrapping onto another id. Scores are dot products of user and book
factors; they are not clamped to the rating scale, and lists may include
books the user already rated unless ``recommend_unrated`` is used.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.best_books import BOOKS_PER_BLOCK, best_books
from shelfwise.operators.recommendations import list_order
from shelfwise.operators.ordering import number_by_seq, top_k_per_group
from shelfwise.operators.split import complete_ratings
from shelfwise.session import cut_lineage, shared_root

log = logging.getLogger(__name__)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _narrow(name: str) -> F.Column:
    c = F.col(name)
    out_of_range = (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))
    message = F.concat(F.lit(f"{name} does not fit in 32 bits: "), c.cast("string"))
    return F.when(out_of_range, F.raise_error(message)).otherwise(c.cast("int")).alias(name)


def als_input(ratings: DataFrame) -> DataFrame:
    """Complete rows as ``user_id int, book_id int, rating float``; fails on an id beyond 32 bits."""
    return complete_ratings(ratings).select(
        _narrow("user_id"), _narrow("book_id"), F.col("rating").cast("float").alias("rating"))


@dataclass(frozen=True)
class AlsParams:
    """Model settings.

    A seed and block counts reproduce the model on any cluster. Raise the
    block counts with the data: a block of users or books, with the factors
    it needs, has to fit in one task.
    """

    rank: int = 20
    max_iter: int = 10
    reg: float = 0.1
    nonnegative: bool = True
    seed: int = 42
    user_blocks: int = 10
    item_blocks: int = 10
    checkpoint_interval: int = 5
    # With a value, ratings say only that a user took up a book: pairs with a rating aim at 1 and weigh
    # 1 + alpha * rating, all others aim at 0 and weigh 1.
    implicit_alpha: float | None = None


def fit_als(train: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit ALS on the complete rows of ``train``.

    The factor lineage is checkpointed to the shared folder every
    ``checkpoint_interval`` iterations, so a lost executor does not replay
    every earlier iteration.
    """
    shared_root(train.sparkSession)
    als = ALS(
        checkpointInterval=params.checkpoint_interval,
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg,
        nonnegative=params.nonnegative,
        seed=params.seed,
        numUserBlocks=params.user_blocks,
        numItemBlocks=params.item_blocks,
        userCol="user_id",
        itemCol="book_id",
        ratingCol="rating",
        implicitPrefs=params.implicit_alpha is not None,
        alpha=params.implicit_alpha or 1.0,
        coldStartStrategy="drop",
    )
    return als.fit(als_input(train))


def factor_table(model: ALSModel) -> DataFrame:
    """``side, id, features``: one row per user ('user') and per book ('book')."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    books = model.itemFactors.select(F.lit("book").alias("side"), "id", "features")
    return users.unionByName(books)


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """``user_id, book_id, rating, prediction`` for rows whose user and book the model knows."""
    scored = model.transform(als_input(rows))
    return scored.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("book_id").cast("bigint").alias("book_id"),
        "rating",
        "prediction",
    )


def _top_lists(model: ALSModel, users: DataFrame, k: int, rated: DataFrame | None = None,
               block_size: int = BOOKS_PER_BLOCK) -> DataFrame:
    """Exactly the ``k`` best books of each user by score, then book id, without those in ``rated``.

    Users whose factors are all zero score every book alike and get the
    smallest allowed book ids directly.
    """
    factors = model.userFactors.withColumn("_zero", F.forall("features", lambda x: x == 0))
    known = cut_lineage(factors.join(users.select(_narrow("user_id").alias("id")).distinct(), "id", "left_semi"))
    flat = known.where("_zero").select(F.col("id").alias("user_id"))
    books = number_by_seq(model.itemFactors.select(F.col("id").alias("book_id")), "book_id")
    done = flat.withColumn("_d", F.lit(0))
    if rated is not None:
        counts = rated.join(flat, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
        done = flat.join(counts, "user_id", "left").withColumn("_d", F.coalesce("_d", F.lit(0)))
    ties = done.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("_d") + k).cast("int"))).alias("n"))
    candidates = ties.join(books, "n").select(
        F.col("user_id").cast("bigint"), F.col("book_id").cast("bigint"), F.lit(0.0).cast("float").alias("score"))
    allowed = candidates if rated is None else candidates.join(rated, ["user_id", "book_id"], "left_anti")
    tied = top_k_per_group(allowed, ["user_id"], list_order(), k).select("user_id", "rank", "book_id", "score")
    return tied.unionByName(best_books(known.where("NOT _zero"), model.itemFactors, k, rated, block_size))


def recommend_all(model: ALSModel, k: int = 10) -> DataFrame:
    """Top ``k`` books for every user the model knows: ``user_id, rank, book_id, score``."""
    return _top_lists(model, model.userFactors.select(F.col("id").alias("user_id")), k)


def recommend_for(model: ALSModel, users: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` books for the given ``user_id`` rows that the model knows."""
    return _top_lists(model, users, k)


def recommend_unrated(model: ALSModel, ratings: DataFrame, k: int = 10, pool: int = BOOKS_PER_BLOCK) -> DataFrame:
    """Top ``k`` books each user of ``ratings`` has not rated, exactly; ``pool`` books are looked at first."""
    rated = cut_lineage(complete_ratings(ratings).select("user_id", "book_id").distinct())
    return _top_lists(model, rated.select("user_id"), k, rated, pool)


def save_model(model: ALSModel, path: str) -> None:
    """Write the model to ``path``, replacing earlier output."""
    model.write().overwrite().save(path)


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)
