"""From raw documents to sharded training text, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, language, mixing, sharding, simhash
from shelfwise.llm.text import beside
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str,
                      languages: Collection[str] | None = None) -> DataFrame:
    """Name the language of documents that lack one; texts without letters go.

    With ``languages`` only documents in one of these stay. When no document
    names its language there is none to recognise: every text with a letter
    stays, or none if ``languages`` asks for some.
    """
    profiles = language.fit_profiles(docs)
    if not profiles.languages:
        return docs.where(docs["text"].rlike(r"\p{L}") if languages is None else F.lit(False))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"])
    found = language.identify_languages(rows, profiles).where(F.col("lang_pred") != language.UNKNOWN)
    named = F.when(F.col("doc.lang") != language.UNKNOWN, F.col("doc.lang")).otherwise(F.col("lang_pred"))
    found = found.select("doc.*", named.alias("_named"))
    if languages is not None:
        found = found.where(F.col("_named").isin(*languages))
    return found.withColumn("lang", F.col("_named")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some twice, so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal size."""
    return beside(sharding.shard_documents(docs), "size", "shard", "slot")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the result adds ``size, shard`` and ``slot`` to the columns."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{work}/stage-{number}")
        docs = spark.read.parquet(f"{work}/stage-{number}")
    return docs
