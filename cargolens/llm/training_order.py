"""Writing token sequences in training order, for sequential and resumable reads.

A keyed Feistel permutation gives every sequence its global slot. A shard
holds a fixed number of consecutive slots and every slot the same number of
bytes, so a reader finds any slot without an index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.packing import WINDOW
from cargolens.llm.tables import documents
from cargolens.llm.tokens import default_tokenizer, word_tokenizer
from cargolens.llm.words import text_slices
from cargolens.session import run_dir

SHARD_SLOTS = 4096
KEY = 20240229
ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int = KEY) -> np.ndarray:
    """The slots of the given indices under a keyed permutation of 0 to size - 1.

    The network permutes the next power of four; a value outside the range
    is permuted again until it falls inside.
    """
    half = max(1, -(-max(size - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, ROUNDS, dtype=np.uint64) | np.uint64(1)
    slots, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = slots[outside] >> np.uint64(half), slots[outside] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * k
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[outside] = (left << np.uint64(half)) | right
        outside = slots >= size
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Columns doc_ids, n_tokens, ids: the documents of each task end to end, cut into windows.

    ``ids`` always has 2 * window bytes, little-endian 16-bit ids filled up
    with zeros. A null text is an empty one, which has the end id alone.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        ids, owners = np.zeros(0, np.uint32), np.zeros(0, np.int64)

        def rows(size: int) -> pa.RecordBatch:
            full = np.zeros(-(-size // window) * window, "<u2")
            full[:size] = ids[:size]
            docs_of = [pd.unique(owners[at : min(at + window, size)]) for at in range(0, size, window)]
            stored = full.tobytes()
            return pa.RecordBatch.from_pydict({
                "doc_ids": pa.array(docs_of, pa.list_(pa.int64())),
                "n_tokens": np.minimum(size - np.arange(0, size, window), window),
                "ids": pa.array([stored[at : at + 2 * window] for at in range(0, len(stored), 2 * window)], pa.binary()),
            })

        for part in text_slices(batches):
            new, bounds = encoder.encode(part.column("text"))
            if new.max(initial=0) >= 1 << 16:
                raise ValueError("the tokenizer has ids that need more than 16 bits")
            ids = np.concatenate((ids, new))
            owners = np.concatenate((owners, np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), np.diff(bounds))))
            if len(ids) >= window:
                whole = len(ids) // window * window
                yield rows(whole)
                ids, owners = ids[whole:], owners[whole:]
        if len(ids):
            yield rows(len(ids))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_ids array<long>, n_tokens long, ids binary")


def write_training_order(sequences: DataFrame, path: str, key: int = KEY, shard_slots: int = SHARD_SLOTS) -> None:
    """Write the sequences to ``path`` as shards of consecutive slots, each sorted by slot.

    The sequences are kept once, so that each has the same number whenever a
    lost part is read again; numbers run on from one stored slice to the next.
    """
    spark = sequences.sparkSession
    stage = run_dir(spark, "token_sequences")
    sequences.withColumn("id", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(stage)
    stored = spark.read.parquet(stage).withColumn("slice", F.shiftright("id", 33))
    slices = stored.groupBy("slice").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = stored.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size, key))

    # One row for each task that wrote sequences.
    numbered = stored.join(F.broadcast(slices.select("slice", before.alias("before"))), "slice")
    placed = numbered.select(slot(F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)).alias("slot"), "doc_ids", "n_tokens", "ids")
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_slots))
    shards = max(1, -(-size // shard_slots))
    placed.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)


def read_training_order(spark: SparkSession, path: str, first_slot: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The stored sequences from ``first_slot`` on; only shards that hold such slots are read."""
    schema = "slot long, doc_ids array<long>, n_tokens long, ids binary, shard long"
    return spark.read.schema(schema).parquet(path).where((F.col("shard") >= first_slot // shard_slots) & (F.col("slot") >= first_slot))


def ordered_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents in training order; slot, shard, place in it, tokens, checksum and documents of every sequence."""
    path = run_dir(spark, "training_order")
    write_training_order(token_sequences(documents(spark, source_dir), default_tokenizer()), path)
    stored = read_training_order(spark, path)
    return stored.select("slot", "shard", (F.col("slot") % SHARD_SLOTS).alias("place"), "n_tokens", F.crc32("ids").alias("ids_crc32"), "doc_ids")
