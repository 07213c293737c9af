"""Token sequences in training order, as binary shards that can be read from any point.

Documents become token ids, packed into sequences of equal length. A keyed
Feistel network permutes the sequence numbers; numbers that fall outside the
range are sent through again until they land inside (cycle walking), so every
sequence gets its own global slot and the order needs neither a sort of random
numbers nor a stored list. Shard ``s`` holds the slots from ``s * rows`` on,
one fixed stride each: slot ``n`` starts at byte ``(n - s * rows) * stride``.
A reader that stopped at a slot seeks there and reads on.

Token ids are unsigned 16-bit numbers, lowest byte first. Spark's writer puts a
separator after every row; it takes the room of one token, holds no token's
number, and readers leave it out.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage, new_work_dir

# The split pattern published with the vocabulary's rank file.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = 50256
SEPARATOR = b"\xff\xff"
SEQUENCE_TOKENS = 1024
ROWS_PER_SHARD = 8192

# Shards are written in so many rounds. With this setting Spark drops what a round has shuffled when the round ends.
WRITE_ROUNDS = 3
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROUNDS = 4
ROUND_KEYS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


@functools.lru_cache(maxsize=2)
def bpe_encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def feistel_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. total - 1`` applied to ``numbers``."""
    half = max(1, ((max(total, 2) - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = np.asarray(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for n in range(ROUNDS):
            mixed = (right + np.uint64((key + n) % 2**64)) * np.uint64(ROUND_KEYS[n])
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(ROUND_KEYS[(n + 1) % ROUNDS])
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        out[walking] = left << np.uint64(half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def packed_sequences(docs: DataFrame, ranks: bytes, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``part, nth, tokens``: the texts of ``docs`` as sequences, numbered within each input partition.

    An end-of-text id follows each document and stands nowhere else, except
    that it fills up the last sequence of a partition. Documents run on from one
    sequence to the next. A null or empty text is an empty document, a repeated
    row one more document; an empty table gives no sequences.
    """
    width = sequence_tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, nth = bpe_encoding(ranks).encode_to_numpy, 0
        rest, end = np.zeros(0, np.uint16), np.array([END_OF_TEXT])

        def rows(flat: np.ndarray) -> pa.RecordBatch:
            nonlocal nth
            values = [r.tobytes() for r in flat.astype("<u2").reshape(-1, width)]
            nth += len(values)
            numbers = np.arange(nth - len(values), nth)
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(values, pa.binary())], ["nth", "tokens"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids = [rest]
                for text in batch.column(0).slice(at, 500).to_pylist():
                    ids += [encode(text or "", disallowed_special=()), end]
                flat = np.concatenate(ids).astype(np.uint16)
                whole = len(flat) // width * width
                rest = flat[whole:]
                if whole:
                    yield rows(flat[:whole])
        if len(rest):
            yield rows(np.pad(rest, (0, width - len(rest)), constant_values=END_OF_TEXT))

    packed = docs.select(docs["text"]).mapInArrow(pack, "nth bigint, tokens binary")
    return packed.select(F.spark_partition_id().alias("part"), "nth", "tokens")


def write_training_order(docs: DataFrame, folder: str, ranks: bytes, key: int = 1,
                         sequence_tokens: int = SEQUENCE_TOKENS, rows_per_shard: int = ROWS_PER_SHARD) -> int:
    """Write the sequences of ``docs`` under ``folder`` in the order that ``key`` gives; returns their number.

    The packed sequences are stored first, so the numbers stay fixed if a task
    has to run again. Part file ``s`` is shard ``s``. Shards are written in
    rounds, so that only a part of the sequences is held shuffled at a time.
    """
    spark = docs.sparkSession
    stored = f"{new_work_dir(spark, 'sequences')}/packed"
    packed_sequences(docs, ranks, sequence_tokens).write.option("compression", "zstd").parquet(stored)
    rows = spark.read.parquet(stored)
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = cut_lineage(parts.select("part", "n", earlier.alias("before")))
    total = parts.agg(F.sum("n")).first()[0] or 0

    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(feistel_slots(numbers.to_numpy(), total, key))

    slot = F.arrow_udf(slots, "bigint").asNondeterministic()(F.col("before") + F.col("nth"))
    # One small row per input partition, so the sequences need not move to be numbered.
    placed = rows.join(F.broadcast(parts), "part").select(slot.alias("slot"), "tokens")
    placed = placed.withColumn("shard", F.floor(F.col("slot") / rows_per_shard).cast("int"))
    n_shards = max(1, -(-total // rows_per_shard))
    before = spark.conf.get(DROP_SHUFFLED)
    spark.conf.set(DROP_SHUFFLED, "true")
    try:
        for nth in range(min(WRITE_ROUNDS, n_shards)):
            now = placed.where(F.col("shard") % WRITE_ROUNDS == nth)
            ordered = now.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("slot")
            ordered.select(F.col("tokens").cast("string").alias("value")).write.mode("append" if nth else "error").options(
                lineSep=SEPARATOR.decode("latin-1"), encoding="ISO-8859-1").text(folder)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    return total


def read_sequences(shard: bytes | memoryview, sequence_tokens: int = SEQUENCE_TOKENS, first: int = 0) -> np.ndarray:
    """The sequences of one shard file from row ``first`` on, as a table of token ids."""
    stride = sequence_tokens + 1
    return np.frombuffer(shard, "<u2", offset=2 * stride * first).reshape(-1, stride)[:, :-1]


def training_manifest(spark: SparkSession, folder: str, sequence_tokens: int = SEQUENCE_TOKENS,
                      rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """``slot, shard, byte_offset, n_tokens, n_document_ends, crc32`` for every sequence, read from the shards.

    ``n_tokens`` leaves out end-of-text ids; ``n_document_ends`` counts them,
    fill included.
    """
    names = ["slot", "shard", "byte_offset", "n_tokens", "n_document_ends", "crc32"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = int(os.path.basename(path).split("-")[1])
                rows = read_sequences(memoryview(content.as_buffer()), sequence_tokens)
                nth = np.arange(len(rows))
                ends = (rows == END_OF_TEXT).sum(1)
                columns = [shard * rows_per_shard + nth, np.full(len(rows), shard), nth * 2 * (sequence_tokens + 1),
                           sequence_tokens - ends, ends, np.array([zlib.crc32(r.tobytes()) for r in rows], np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return files.mapInArrow(check, ", ".join(f"{n} bigint" for n in names))
