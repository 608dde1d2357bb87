"""Cutting a table into shards along a Hilbert curve through several of its columns.

Rows that are alike in all of the chosen columns lie close together on the
curve, so each shard covers a small range of every column, and a reader
who filters by any of them skips most shards by their files' statistics.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.llm.tables import documents
from cargolens.session import work_dir

SHARDS = 40
#: Each column is cut into up to 2 ** BITS ranges of about equally many rows.
BITS = 6


def curve_steps(dimensions: int) -> list[int]:
    """The curve's turns: for ``state << dimensions | corner`` the next state and the corner's place, packed alike.

    A state holds the corner where the curve enters a cube and the
    direction in which it leaves; the corners follow in Gray code order.
    """
    n, corners = dimensions, 1 << dimensions

    def turned(value: int, by: int) -> int:
        by %= n
        return (value << by | value >> (n - by)) & (corners - 1)

    place = {i ^ i >> 1: i for i in range(corners)}  # of each Gray code
    steps = []
    for entry in range(corners):
        for direction in range(n):
            for corner in range(corners):
                at = place[turned(corner ^ entry, n - direction - 1)]
                start = (at - 1) // 2 * 2 if at else 0
                odd = at if at % 2 else max(at - 1, 0)
                exits = (odd ^ odd + 1).bit_length() - 1 if at else 0
                entered = entry ^ turned(start ^ start >> 1, direction + 1)
                steps.append((entered * n + (direction + exits + 1) % n) << n | at)
    return steps


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates, each from 0 to 2 ** ``bits`` - 1."""
    n = len(cells)
    steps = F.array(*map(F.lit, curve_steps(n)))
    corners = F.array(*(
        sum((F.shiftright(c, level).bitwiseAND(1) * (1 << k) for k, c in enumerate(cells)), F.lit(0)).cast("long") for level in reversed(range(bits))
    ))

    # The way so far: the state in the last 16 bits, the place on the curve before them.
    def turn(way: Column, corner: Column) -> Column:
        step = F.get(steps, (way.bitwiseAND(0xFFFF) * (1 << n) + corner).cast("int")).cast("long")
        return F.shiftleft(F.shiftleft(F.shiftright(way, 16), n).bitwiseOR(step.bitwiseAND((1 << n) - 1)), 16).bitwiseOR(F.shiftright(step, n))

    return F.shiftright(F.aggregate(corners, F.lit(0).cast("long"), turn), 16)


def _number(rows: DataFrame, name: str) -> Column:
    """A column's value as a number in the same order; texts count by their first seven bytes."""
    if isinstance(rows.schema[name].dataType, T.StringType):
        start = F.hex(F.substring(F.col(name).cast("binary"), 1, 7))
        return F.conv(F.rpad(start, 14, "0"), 16, 10).cast("long")
    return F.col(name)


def _cell(number: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are not above ``number``, by halving; null counts as below all."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(number >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def shard_rows(rows: DataFrame, dimensions: list[str], size: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with columns curve (the cell's place), shard and slot (the row's place in the shard, from 0).

    Shards are runs along the curve whose sums of ``size`` differ by no more
    than single rows; columns of these three names are replaced. A null
    dimension stands before all values, a null size counts as 0. Rows of
    one cell are put in order by their sizes and hashes, so equal rows lie
    together, each with a slot of its own. An empty table stays empty.
    """
    work_dir(rows.sparkSession)
    rows = rows.drop("curve", "shard", "slot")
    numbered = rows.select(*(_number(rows, d).alias(d) for d in dimensions))
    shares = F.array(*(F.lit(i / (1 << BITS)) for i in range(1, 1 << BITS)))
    # A few numbers for each dimension, whatever the size of the table.
    bounds = numbered.agg(*(F.percentile_approx(d, shares, 10_000).alias(d) for d in dimensions)).first()
    cells = rows.select("*", *(_cell(_number(rows, d), sorted(set(bounds[d] or []))).alias(f"_cell{k}") for k, d in enumerate(dimensions)))
    on_curve = cells.select(*rows.columns, curve_index([F.col(f"_cell{k}") for k in range(len(dimensions))]).alias("curve"))

    order = ["curve", "_size", "_hash"]
    keyed = on_curve.select("*", F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"), F.xxhash64(*rows.columns).alias("_hash"))
    # Stored, so that a lost executor cannot draw the borders of the ranges anew.
    ranged = keyed.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    sums = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_row"),
        F.greatest(F.sum("bytes").over(Window.partitionBy()), F.lit(1)).alias("_total"),
    )
    placed = ranged.withColumns({
        "_own_bytes": F.coalesce(F.sum("_size").over(so_far), F.lit(0)), "_own_row": F.count("*").over(so_far),
    }).join(F.broadcast(starts), "_range")
    middle = "(2 * (_bytes + _own_bytes) + _size)"
    cut = placed.select(
        *rows.columns, "curve", F.least(F.expr(f"{middle} * {shards} div (2 * _total)"), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_row") + F.col("_own_row")).alias("_row"),
    )
    firsts = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(firsts), "shard").select(*rows.columns, "curve", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, dimensions: list[str], shards: int = SHARDS) -> DataFrame:
    """Write ``docs`` (with a column text) under ``path``, a folder for each shard, in the order of the curve; returns the table."""
    sized = docs.withColumn("n_bytes", F.octet_length("text"))
    shard_rows(sized, dimensions, "n_bytes", shards).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, by its source, language and length."""
    docs = documents(spark, source_dir).select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs, ["source", "lang", "size"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
