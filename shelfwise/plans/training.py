"""Jobs that split ratings, fit the factor model, evaluate it and recommend.

The default split is the reproducible hash split (seed 42, 80/20). The model
is rank 20, 10 iterations, regularization 0.1, non-negative, seed 42.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.scores import user_bucket
from shelfwise.operators import baselines as B
from shelfwise.operators import metrics as M
from shelfwise.operators import model as ML
from shelfwise.operators import newcomers as N
from shelfwise.operators import recommendations as R
from shelfwise.operators import split as SP
from shelfwise.operators.prepare import distinct_keys
from shelfwise.plans.preparation import prepare_book_ratings
from shelfwise.session import cut_lineage, new_work_dir
from shelfwise.sources.csv import read_recs_csv, write_csv, write_recs_csv
from shelfwise.sources.tables import read_book_ratings, read_rec_requests

log = logging.getLogger(__name__)

SPLIT_COLUMNS = ["user_id", "book_id", "rating", "title", "split"]


def holdout_split_hash(spark: SparkSession, folder: str, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Every complete rating labelled 'train' or 'test' by the seeded hash of user and book."""
    return SP.hash_split(read_book_ratings(spark, folder), seed, train_share).select(SPLIT_COLUMNS)


def holdout_split_random(spark: SparkSession, folder: str, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Every complete rating labelled 'train' or 'test' by a seeded random split."""
    return SP.random_split(read_book_ratings(spark, folder), seed, train_share).select(SPLIT_COLUMNS)


def als_input_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete ratings narrowed to the model's 32-bit ids; fails on a wider id."""
    return ML.als_input(read_book_ratings(spark, folder))


def relevant_items(spark: SparkSession, folder: str, threshold: float = 4.0) -> DataFrame:
    """Per user, the ascending array of test books rated at least ``threshold``."""
    test = SP.side(SP.hash_split(read_book_ratings(spark, folder)), "test")
    return M.relevant_items(test, threshold)


@dataclass
class HoldoutModel:
    """A model fitted on the train side of a split, with both sides at hand."""

    model: ALSModel
    train: DataFrame
    test: DataFrame


def fit_on_train(ratings: DataFrame, params: ML.AlsParams = ML.AlsParams()) -> HoldoutModel:
    """Hash-split ``ratings`` and fit on the train side."""
    split = SP.hash_split(ratings)
    train = SP.side(split, "train")
    test = SP.side(split, "test")
    model = ML.fit_als(train, params)
    return HoldoutModel(model, train, test)


def fit_als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """User and book factors of the model fitted on the train split."""
    return ML.factor_table(fit_on_train(read_book_ratings(spark, folder)).model)


def predict_holdout_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for test rows whose user and book were seen in train."""
    fitted = fit_on_train(read_book_ratings(spark, folder))
    return ML.predict(fitted.model, fitted.test)


def recommend_top_k_all_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k books for every train user of the model fitted on the train split."""
    fitted = fit_on_train(read_book_ratings(spark, folder))
    return ML.recommend_all(fitted.model, k)


def recommend_for_requested_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k lists only for requested users the model knows (train users)."""
    fitted = fit_on_train(read_book_ratings(spark, folder))
    users = R.requested_users(read_rec_requests(spark, folder)).join(
        distinct_keys(fitted.train, "user_id"), "user_id", "left_semi")
    return ML.recommend_for(fitted.model, users, k)


def recommend_unrated_books(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Refit on all complete ratings and recommend only books each user never rated."""
    ratings = SP.complete_ratings(read_book_ratings(spark, folder))
    model = ML.fit_als(ratings)
    return ML.recommend_unrated(model, ratings, k)


def save_and_reload_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save, load back, and score the test rows with both models side by side."""
    fitted = fit_on_train(read_book_ratings(spark, folder))
    path = model_dir or new_work_dir(spark, "als-model")
    ML.save_model(fitted.model, path)
    loaded = ML.load_model(path)
    test = ML.als_input(fitted.test)
    first = fitted.model.transform(test).withColumnRenamed("prediction", "prediction_fitted")
    both = loaded.transform(first).withColumnRenamed("prediction", "prediction_loaded")
    return both.select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("book_id").cast("bigint").alias("book_id"),
        "prediction_fitted", "prediction_loaded")


def recommend_from_saved_model(spark: SparkSession, folder: str, model_dir: str | None = None, k: int = 10,
                               output: str | None = None) -> DataFrame:
    """Every known user's titled top-k list from a saved model, without fitting.

    Without ``model_dir`` a model is first fitted on the train split and saved.
    The lists are also written as CSV to ``output``. A folder without a model
    fails with its name.
    """
    ratings = read_book_ratings(spark, folder)
    if model_dir is None:
        model_dir = new_work_dir(spark, "als-model")
        ML.save_model(fit_on_train(ratings).model, model_dir)
    lists = cut_lineage(R.attach_titles(ML.recommend_all(ML.load_model(model_dir), k), ratings))
    write_recs_csv(lists, output or new_work_dir(spark, "user-recommendations"))
    return lists.select("user_id", "rank", "book_id", "score", "title")


def stored_recommendation_view(spark: SparkSession, folder: str, recommendations: str) -> DataFrame:
    """Requested users' lists from a stored recommendations CSV, with titles, rater counts and score bands."""
    recs = read_recs_csv(spark, recommendations)
    return R.user_recommendation_view(recs, read_book_ratings(spark, folder), read_rec_requests(spark, folder))


def serve_stored_recommendations(spark: SparkSession, folder: str, recommendations: str | None = None) -> DataFrame:
    """Answer the request log from a stored recommendations CSV; a training run writes one if none is given."""
    if recommendations is None:
        recommendations = new_work_dir(spark, "user-recommendations")
        train_evaluate_recommend_run(read_book_ratings(spark, folder), recommendations)
    view = stored_recommendation_view(spark, folder, recommendations)
    return view.select("user_id", "rank", "book_id", "title", "rated_by_users",
                       F.col("score").cast("float").alias("score"), "band")


def recommendation_coverage(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Share of the train catalog that appears in at least one user's top-k list."""
    fitted = fit_on_train(read_book_ratings(spark, folder))
    return M.catalog_coverage(ML.recommend_all(fitted.model, k), fitted.train.select("book_id"))


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: recommendation requests, blank ones, unknown users and the share that can be served."""
    return R.request_coverage(read_rec_requests(spark, folder), read_book_ratings(spark, folder))


def holdout_metrics(fitted: HoldoutModel, k: int = 10, threshold: float = 4.0,
                    lists: DataFrame | None = None) -> DataFrame:
    """Error over scored test rows and ranking quality of train users with relevant test books.

    Lists are the model's top ``k`` over train books, already-rated books
    included; truth keeps test books the model never saw. When no user can be
    ranked the ranking metrics are NULL and a notice is logged. ``lists`` may
    pass every train user's top ``k`` when it is already computed.
    """
    scored = ML.predict(fitted.model, fitted.test)
    errors = M.regression_report(scored).withColumnRenamed("n", "n_scored")
    truth = M.relevant_pairs(fitted.test, threshold)
    ranked_users = distinct_keys(truth, "user_id").join(distinct_keys(fitted.train, "user_id"), "user_id", "left_semi")
    if lists is None:
        lists = ML.recommend_for(fitted.model, ranked_users, k)
    else:
        lists = lists.join(ranked_users, "user_id", "left_semi")
    per_user = M.per_user_ranking_metrics(lists, truth, k)
    ranking = M.ranking_report(per_user)
    return _side_by_side(errors, ranking)


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row reports into one row (joined on a constant key)."""
    a = left.withColumn("_one", F.lit(1))
    b = right.withColumn("_one", F.lit(1))
    return a.join(b, "_one").drop("_one")


def learned_holdout_metrics(spark: SparkSession, folder: str, k: int = 10, threshold: float = 4.0) -> DataFrame:
    """Holdout error and ranking quality of the model fitted on the train split."""
    fitted = fit_on_train(read_book_ratings(spark, folder))
    report = cut_lineage(holdout_metrics(fitted, k, threshold))
    _log_report(report)
    return report


def baseline_holdout_report(spark: SparkSession, folder: str, k: int = 10, threshold: float = 4.0) -> DataFrame:
    """Holdout error of plain averages and ranking quality of one bestseller list, as marks for the model to beat.

    Rows and users are those that ``learned_holdout_metrics`` scores.
    """
    split = SP.hash_split(read_book_ratings(spark, folder))
    train, test = SP.side(split, "train"), SP.side(split, "test")
    truth = M.relevant_pairs(test, threshold).join(distinct_keys(train, "user_id"), "user_id", "left_semi")
    lists = B.bestseller_lists(train, distinct_keys(truth, "user_id"), k)
    ranking = M.ranking_report(M.per_user_ranking_metrics(lists, truth, k))
    return _side_by_side(B.average_errors(train, test), ranking)


def tune_factor_model(spark: SparkSession, folder: str, ranks: Sequence[int] = (10, 20, 40),
                      regs: Sequence[float] = (0.05, 0.1, 0.2)) -> DataFrame:
    """Validation error of every rank and regularization, and the best setting's error on the test ratings.

    The train side is split again to fit and to validate. Equal errors go to
    the smaller rank, then the larger regularization. The test side is only
    used once the choice is made, with a model refitted on all train rows.
    """
    split = SP.hash_split(read_book_ratings(spark, folder))
    train, test = cut_lineage(SP.side(split, "train")), SP.side(split, "test")
    inner = SP.hash_split(train, seed=43)
    fitting, validation = cut_lineage(SP.side(inner, "train")), cut_lineage(SP.side(inner, "test"))

    def errors(params: ML.AlsParams, known: DataFrame, held_out: DataFrame) -> tuple[int, float | None]:
        report = M.regression_report(ML.predict(ML.fit_als(known, params), held_out))
        return tuple(report.select("n", "rmse").first())

    tried = {(rank, reg): errors(ML.AlsParams(rank=rank, reg=reg), fitting, validation) for rank in ranks for reg in regs}
    scored = [(rmse, rank, -reg) for (rank, reg), (n, rmse) in tried.items() if n]
    chosen, test_rmse = None, None
    if scored:
        _, rank, reg = min(scored)
        chosen = rank, -reg
        test_rmse = errors(ML.AlsParams(rank=rank, reg=-reg), train, test)[1]
    rows = [(*setting, *found, setting == chosen, test_rmse if setting == chosen else None)
            for setting, found in tried.items()]
    return spark.createDataFrame(
        rows, "rank int, reg double, n_scored bigint, rmse double, chosen boolean, test_rmse double")


def recommend_newcomers(spark: SparkSession, folder: str, k: int = 10, known_share: float = 0.8) -> DataFrame:
    """Top-k lists for users the model was not fitted on, from their own ratings and the fitted book factors.

    A hash of the user id takes ``known_share`` of the users to fit the model;
    the others are the newcomers.
    """
    ratings = SP.complete_ratings(read_book_ratings(spark, folder))
    new = user_bucket("user_id") >= round(100 * known_share)
    params = ML.AlsParams()
    return N.recommend_to_newcomers(ML.fit_als(ratings.where(~new), params), ratings.where(new), k, params.reg)


def _log_report(report: DataFrame) -> None:
    row = report.first()
    if row is None:
        return
    log.info("holdout: n_scored=%s rmse=%s mae=%s", row["n_scored"], row["rmse"], row["mae"])
    if not row["users"]:
        log.warning("ranking metrics skipped: no test user with a relevant book is known to the model")
    else:
        log.info("ranking over %s users: precision@k=%s recall@k=%s map=%s ndcg@k=%s", row["users"],
                 row["precision_at_k"], row["recall_at_k"], row["map"], row["ndcg_at_k"])


@dataclass
class TrainingRun:
    """Everything one training run produces."""

    model: ALSModel
    metrics: DataFrame
    recommendations: DataFrame
    output: str


def train_evaluate_recommend_run(ratings: DataFrame, output: str, k: int = 10,
                                 metrics_output: str | None = None) -> TrainingRun:
    """Split, fit, report holdout metrics and write every train user's titled top-k list.

    The list is written as a header CSV (``user_id,book_id,score,title``),
    replacing earlier output, in parallel part files. The one-row metrics
    table is logged and written as a header CSV to ``metrics_output``
    (default: ``<output>-metrics``). The top-k lists, the costliest step, are
    computed once and checkpointed; evaluation takes its users' lists from
    them.
    """
    fitted = fit_on_train(ratings)
    lists = cut_lineage(ML.recommend_all(fitted.model, k))
    metrics = cut_lineage(holdout_metrics(fitted, k, lists=lists))
    _log_report(metrics)
    write_csv(metrics, metrics_output or f"{output.rstrip('/')}-metrics", single_file=True)
    recs = R.attach_titles(lists, ratings).select(
        "user_id", "book_id", F.col("score").cast("float").alias("score"), "title")
    write_recs_csv(recs, output)
    return TrainingRun(fitted.model, metrics, recs, output)


def train_evaluate_recommend(spark: SparkSession, folder: str, k: int = 10, output: str | None = None) -> DataFrame:
    """Run training on the prepared ratings and return the written recommendations."""
    path = output or new_work_dir(spark, "user-recommendations")
    run = train_evaluate_recommend_run(read_book_ratings(spark, folder), path, k)
    return read_recs_csv(spark, run.output).select(
        "user_id", "book_id", F.col("score").cast("float").alias("score"), "title")


def raw_to_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Prepare the raw catalog and rating lines, then train, evaluate and recommend."""
    prepared = prepare_book_ratings(spark, folder)
    path = new_work_dir(spark, "user-recommendations")
    run = train_evaluate_recommend_run(prepared, path, k)
    return read_recs_csv(spark, run.output).select(
        "user_id", "book_id", F.col("score").cast("float").alias("score"), "title")
