"""The curve's defining property, and shards that are even, gapless and worth skipping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargolens.llm.hilbert_shards import curve_index, shard_rows, write_shards


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbouring_cells(spark, dimensions, bits):
    names = [f"c{k}" for k in range(dimensions)]
    cells = spark.range(1 << dimensions * bits).select(*(F.expr(f"CAST((id >> {k * bits}) & {(1 << bits) - 1} AS INT)").alias(c) for k, c in enumerate(names)))
    way = cells.withColumn("place", curve_index([F.col(c) for c in names], bits)).orderBy("place").collect()
    assert [r.place for r in way] == list(range(1 << dimensions * bits))
    assert all(sum(abs(a[c] - b[c]) for c in names) == 1 for a, b in zip(way, way[1:]))


def test_shards_are_even_and_gapless(odd_docs):
    sized = odd_docs.where("text IS NULL OR length(text) < 20000").withColumn("size", F.octet_length("text"))
    rows = shard_rows(sized, ["source", "lang", "size"], "size", 7).collect()
    assert len(rows) == sized.count()
    total, largest = sum(r["size"] or 0 for r in rows), max(r["size"] or 0 for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] or 0 for r in own) - total / 7) <= largest
    by_place = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in by_place] == sorted(r.curve for r in rows)


def test_one_source_may_hold_most_rows_and_tables_may_be_empty(spark, odd_docs):
    hot = spark.range(3000).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(99).cast("string").alias("source"), F.lit(5).alias("size"))
    counts = shard_rows(hot, ["source", "id"], "size", 8).groupBy("shard").count().collect()
    assert {r["count"] for r in counts} == {375}
    assert shard_rows(hot.limit(0), ["source", "id"], "size").collect() == []


def test_readers_can_skip_files_by_any_dimension(spark, scratch):
    docs = spark.range(4000).select(
        F.concat(F.lit("site"), F.lpad((F.hash("id") % 40 + 40).cast("string"), 2, "0")).alias("source"),
        (F.xxhash64("id") % 1000).alias("score"), F.lit("some text").alias("text"),
    )
    stored = write_shards(docs, f"{scratch}/shards", ["source", "score"], 16)
    assert stored.count() == 4000 and stored.select("shard").distinct().count() == 16
    ranges = stored.groupBy("shard").agg(*(f(c).alias(f"{n}_{c}") for c in ("source", "score") for f, n in ((F.min, "low"), (F.max, "high")))).collect()
    assert sum(r.low_score <= 0 <= r.high_score for r in ranges) <= 8
    assert sum(r.low_source <= "site40" <= r.high_source for r in ranges) <= 8
