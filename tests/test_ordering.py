"""Skew-safe numbering helpers agree with a plain global ordering."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import number_by_seq, prefix_max_before, rank_within_groups


def test_number_by_seq_across_many_buckets(spark):
    seqs = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(s, f"k{s}") for s in seqs], "seq bigint, key string")
    got = {r.key: r.n for r in number_by_seq(df, "seq", ["key"], shift=4).collect()}
    want = {f"k{s}": i + 1 for i, s in enumerate(sorted(seqs))}
    assert got == want


def test_prefix_max_before_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, v bigint")
    got = {r.seq: r.m for r in prefix_max_before(df, "seq", "v", "m", shift=3).collect()}
    for i, _ in rows:
        earlier = [v for s, v in rows if s < i and v is not None]
        assert got[i] == (max(earlier) if earlier else None)


def test_rank_within_groups_splits_a_hot_group(spark):
    rnd = random.Random(3)
    # one hot user with most rows, plus small users; made-up scores
    rows = [(1, b, rnd.randint(0, 50) / 10) for b in range(2000)]
    rows += [(u, b, rnd.randint(0, 50) / 10) for u in range(2, 40) for b in range(5)]
    df = spark.createDataFrame(rows, "user_id bigint, book_id bigint, score double")
    order = [F.desc("score"), F.asc("book_id")]
    got = rank_within_groups(df, ["user_id"], order, "rank", partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    expected = sorted(map(tuple, want.select("user_id", "book_id", "rank").collect()))
    assert sorted(map(tuple, got.select("user_id", "book_id", "rank").collect())) == expected


def test_cluster_conf_sizes_partitions():
    from shelfwise.session import cluster_conf

    big = cluster_conf(8000, 100 * 2**40)
    assert big["spark.sql.shuffle.partitions"] == "50000"
    assert cluster_conf(8, 1000)["spark.sql.shuffle.partitions"] == "16"
