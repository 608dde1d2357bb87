"""Reading CSV files of any size whose quoted values may hold line breaks.

Spark can split a CSV file among tasks only if every line is a record.
Here the lines are read in parallel, and whether a line begins inside
quotes follows from the quotes before it: each part of a file counts its
own, and a small table with one row for each part carries the sums on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.schema import RAW_SCHEMA
from cargolens.session import run_dir


class MalformedCsvError(RuntimeError):
    """A CSV file has quotes that never end, or no header."""


# Stands in for a quoted empty field while parsing, so that it can be told
# apart from an unquoted empty field, which is NULL.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"


def running_counts(lines: DataFrame) -> DataFrame:
    """``lines`` with counts over the lines up to each in its part of a file: they stay in the order and the task they are read in.

    ``odd`` tells whether the quotes before a line are odd in number;
    ``begun0`` and ``begun1`` are the records begun up to it if the part
    begins outside quotes, and if inside.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, so_far = None, (0, 0, 0)
        for frame in frames:
            for part, rows in frame.groupby(["file", "start"], sort=False):
                quotes, begun0, begun1 = so_far if part == last else (0, 0, 0)
                total = rows["quotes"].cumsum() + quotes
                odd = (total - rows["quotes"]) % 2
                rows = rows.assign(odd=odd, begun0=(1 - odd).cumsum() + begun0, begun1=odd.cumsum() + begun1)
                last, so_far = part, (total.iloc[-1], rows["begun0"].iloc[-1], rows["begun1"].iloc[-1])
                yield rows

    return lines.mapInPandas(count, "file string, start long, line long, value string, quotes long, odd long, begun0 long, begun1 long")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV file or folder at ``path``, each as one text, without each file's first one, its header."""
    part, lines = ["file", "start"], spark.read.option("lineSep", "\n").text(path)
    numbered = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"),
        "value", (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    )
    counted = running_counts(numbered)
    stage = f"{run_dir(spark, 'csv_lines')}/lines"
    counted.write.parquet(stage)
    counted = spark.read.parquet(stage)

    parts = counted.groupBy(*part).agg(F.sum("quotes").alias("quotes"), F.max("begun0").alias("all0"), F.max("begun1").alias("all1"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    parts = parts.withColumn("records", F.coalesce(F.sum(F.when(F.col("inside") == 0, F.col("all0")).otherwise(F.col("all1"))).over(earlier), F.lit(0)))
    parts = parts.select(*part, "quotes", "inside", "records").checkpoint()
    if open_files := parts.groupBy("file").agg(F.sum("quotes").alias("n")).where("n % 2 = 1").limit(3).collect():
        raise MalformedCsvError(f"quotes never end in {[r.file for r in open_files]}")

    # One row for each part of a file as Spark reads it, 128 MB by default.
    placed = counted.join(F.broadcast(parts.drop("quotes")), part).select(
        *part, "line", "value", (F.col("records") + F.when(F.col("inside") == 0, F.col("begun0")).otherwise(F.col("begun1"))).alias("record"),
        ((F.col("odd") == F.col("inside")) & (F.col("quotes") % 2 == 0)).alias("whole"),
    ).where("record > 1")
    pieces = placed.where("NOT whole").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "line", "value"))).alias("lines"))
    joined = pieces.select(F.array_join(F.col("lines.value"), "\n").alias("value"))
    # A carriage return that ends a record belongs to the line break.
    return placed.where("whole").select("value").unionByName(joined).select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from UTF-8 CSV files with a header each, mapped by position to the 33 columns.

    An unquoted empty field is NULL and a quoted one ''. A doubled quote
    inside quotes is one quote; a backslash is an ordinary character. A
    record with too few or too many fields or an id that is no integer
    fails the read.
    """
    options = {
        "mode": "FAILFAST", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": _QUOTED_EMPTY,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    rows = csv_records(spark, path).where("value <> ''").select(F.from_csv("value", ddl, options).alias("row")).select("row.*")
    return rows.select(*(
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
        for f in RAW_SCHEMA.fields
    ))
