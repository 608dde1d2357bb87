"""Profiling of any DataFrame: shape, missing values, statistics, outliers,
frequencies, distributions and correlations.

Each profile is one or two aggregation passes over the table. Results
that describe many columns are built as one wide aggregate row and then
turned into one row per column with ``inline``, so the table is scanned
once rather than once per column. Floating statistics are rounded the
way NumPy rounds: ties go to the even digit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.numeric import WIDE, pearson, round_half_even
from cargolens.schema import CLEAN_SCHEMA, RAW_COLUMNS
from cargolens.session import work_dir
from cargolens.sources.tables import literal_rows

# Numeric columns of the fact table that the statistics summary covers.
DESCRIBE_COLUMNS = [
    "line_item_quantity",
    "line_item_value",
    "unit_price",
    "pack_price",
    "weight_kilograms",
    "freight_cost_usd",
    "freight_pct_of_value",
    "actual_lead_time_days",
    "planned_lead_time_days",
]

# Columns checked for outliers by the interquartile-range rule.
OUTLIER_COLUMNS = ["unit_price", "line_item_value", "freight_cost_usd", "actual_lead_time_days"]

# Columns of the correlation matrix, in matrix order.
CORRELATION_COLUMNS = [
    "line_item_quantity",
    "unit_price",
    "line_item_value",
    "weight_kilograms",
    "freight_cost_usd",
    "freight_pct_of_value",
    "actual_lead_time_days",
    "planned_lead_time_days",
]

QUARTILES = [0.25, 0.5, 0.75]

# Approximate quartiles use this accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10000


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-NULL count of every column, with the row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
            F.col("_n").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(_rows(*structs))


def missing_summary(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL: count and percentage of all rows.

    An empty string is a value, not a missing one.
    """
    return missing_columns(table_profile(df))


def missing_columns(profile: DataFrame) -> DataFrame:
    """``missing_summary`` from the rows of a ``table_profile``."""
    missing = F.col("row_count") - F.col("non_null")
    pct = round_half_even(missing.cast("double") / F.col("row_count").cast("double") * 100.0, 2)
    return profile.where(missing > 0).select(
        "column_name", missing.alias("missing_count"), pct.alias("missing_pct")
    )


def _double(c: str) -> Column:
    return F.col(c).cast("double")


def _exact_mean_double(c: str) -> Column:
    x = F.col(c).cast(WIDE)
    return (F.sum(x) / F.count(x)).cast("double")


def _column_grid(spark: SparkSession, cols: list[str]) -> DataFrame:
    """One row per profiled column: its position and name."""
    return literal_rows(spark, list(enumerate(cols)), "pos int, column_name string")


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each row's profiled values as (pos, column_name, v double, d decimal) rows."""
    values = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(c).alias("column_name"),
                _double(c).alias("v"),
                F.col(c).cast(WIDE).alias("d"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.select(F.inline(values))


def _describe(df: DataFrame, cols: list[str], exact: bool) -> DataFrame:
    """Counts, means and extremes of all columns in one wide aggregation, and their quartiles.

    Exact quartiles come from ``ranked_quantiles`` over the values in long
    form; sketched ones are computed in the same aggregation.
    """

    def statistics(c: str) -> Column:
        v, d = _double(c), F.col(c).cast(WIDE)
        own = [
            F.count(v).alias("count"), (F.sum(d) / F.count(d)).cast("double").alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"),
        ]
        return F.struct(*own) if exact else F.struct(*own, approx_quartiles(v).alias("q"))

    wide = df.agg(*(statistics(c).alias(f"_s{i}") for i, c in enumerate(cols)))
    stats = wide.select(_rows(*(F.struct(F.lit(i).alias("pos"), F.col(f"_s{i}").alias("s")) for i in range(len(cols))))).select("pos", "s.*")
    if exact:
        stats = stats.join(ranked_quantiles(_long_values(df, cols).select("pos", "v")), "pos", "left")
    out = _column_grid(df.sparkSession, cols).join(stats, "pos", "left")

    def r(x: Column) -> Column:
        return round_half_even(x, 2)

    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        r(F.col("mean")).alias("mean"),
        r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"),
        *[(r(F.col("q")[i]) if exact else F.col("q")[i]).alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        r(F.col("max")).alias("max"),
    )


def ranked_quantiles(values: DataFrame, probs: list[float] = QUARTILES, partitions: int | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of (pos, v) rows, one array per pos.

    The p-quantile of n sorted values sits at 0-based position (n - 1)·p,
    interpolating between its two neighbours, as pandas computes it. No
    task holds a whole column: values are counted per distinct value, the
    distinct values are range-partitioned by (pos, v), each slice takes a
    running count, and a small table of slice totals supplies the count
    before each slice. The few target ranks are then matched against the
    rank range each distinct value covers.
    """
    spark = values.sparkSession
    n_parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    counts = values.where(F.col("v").isNotNull()).groupBy("pos", "v").agg(F.count(F.lit(1)).alias("w"))
    # Stored once with their slice numbers: the slices are read twice and must be the same both times.
    work_dir(spark)
    ranged = counts.repartitionByRange(n_parts, "pos", "v").withColumn("_part", F.spark_partition_id()).checkpoint()
    running = F.sum("w").over(
        Window.partitionBy("_part", "pos").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("_cum", running)
    slices = ranged.groupBy("_part", "pos").agg(F.sum("w").alias("_slice"))
    before = F.sum("_slice").over(Window.partitionBy("pos").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = slices.select("_part", "pos", F.coalesce(before, F.lit(0)).alias("_before"), "_slice")
    covered = local.join(offsets.drop("_slice"), ["_part", "pos"]).select(
        "pos", "v", (F.col("_before") + F.col("_cum") - F.col("w")).alias("_lo"), (F.col("_before") + F.col("_cum")).alias("_hi")
    )
    totals = offsets.groupBy("pos").agg(F.sum("_slice").alias("n"))
    targets = totals.select(
        "pos",
        "n",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), ((F.col("n") - 1).cast("double") * F.lit(float(p))).alias("h"))
                    for i, p in enumerate(probs)
                ]
            )
        ),
    ).select(
        F.col("pos").alias("_tpos"),
        F.col("i").alias("_i"),
        F.col("h").alias("_h"),
        (F.floor("h") + 1).cast("long").alias("_r0"),
        F.least(F.ceil("h") + 1, F.col("n")).cast("long").alias("_r1"),
    )
    # Each target rank falls in the rank range (lo, hi] of exactly one distinct value.
    t = F.broadcast(targets)
    low = covered.join(
        t, (F.col("pos") == F.col("_tpos")) & (F.col("_r0") > F.col("_lo")) & (F.col("_r0") <= F.col("_hi"))
    ).select(F.col("_tpos").alias("pos"), F.col("_i").alias("i"), F.col("_h").alias("h"), F.col("v").alias("_v0"))
    high = covered.join(
        t, (F.col("pos") == F.col("_tpos")) & (F.col("_r1") > F.col("_lo")) & (F.col("_r1") <= F.col("_hi"))
    ).select(F.col("_tpos").alias("_hpos"), F.col("_i").alias("_hi_i"), F.col("v").alias("_v1"))
    both = low.join(high, (F.col("pos") == F.col("_hpos")) & (F.col("i") == F.col("_hi_i")))
    q = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("h") - F.floor("h"))
    return both.groupBy("pos").agg(F.sort_array(F.collect_list(F.struct("i", q.alias("q")))).alias("_qs")).select(
        "pos", F.transform("_qs", lambda x: x["q"]).alias("q")
    )


def approx_quartiles(c: Column, accuracy: int = APPROX_ACCURACY) -> Column:
    """Quartiles from a mergeable sketch: actual values, rank error at most n / accuracy."""
    return F.percentile_approx(c, QUARTILES, accuracy)


def describe_numeric(df: DataFrame, cols: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column, in one pass."""
    return _describe(df, cols, exact=True)


def approx_describe_numeric(df: DataFrame, cols: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """``describe_numeric`` with sketched quartiles, which are values of the column and not rounded."""
    return _describe(df, cols, exact=False)


def _fences(df: DataFrame, cols: list[str], k: float, exact: bool) -> DataFrame:
    if exact:
        long = _long_values(df, cols).select("pos", "v")
        q = ranked_quantiles(long, [0.25, 0.75])
        wide = q.agg(*[F.max(F.when(F.col("pos") == i, F.col("q"))).alias(f"q{i}") for i in range(len(cols))])
    else:
        sketched = [approx_quartiles(_double(c)) for c in cols]
        wide = df.agg(*[F.array(q[0], q[2]).alias(f"q{i}") for i, q in enumerate(sketched)])
    out = []
    for i, _ in enumerate(cols):
        q1, q3 = F.col(f"q{i}")[0], F.col(f"q{i}")[1]
        iqr = q3 - q1
        out += [(q1 - F.lit(k) * iqr).alias(f"lo{i}"), (q3 + F.lit(k) * iqr).alias(f"hi{i}")]
    return wide.select(*out)


def _outside(value: Column, i: int) -> Column:
    return (value < F.col(f"lo{i}")) | (value > F.col(f"hi{i}"))


def _outlier_counts(df: DataFrame, cols: list[str], k: float, exact: bool) -> DataFrame:
    fences = _fences(df, cols, k, exact)
    joined = _attach(df.select(*cols), fences)
    aggs = []
    for i, c in enumerate(cols):
        v = _double(c)
        aggs += [F.count_if(v.isNotNull() & _outside(v, i)).alias(f"out{i}"), F.count(v).alias(f"n{i}")]
    wide = _attach(joined.agg(*aggs), fences)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"lo{i}").alias("lower"),
            F.col(f"hi{i}").alias("upper"),
            F.col(f"out{i}").alias("outliers"),
            F.col(f"n{i}").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(_rows(*structs))


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row; the broadcast side is one row."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left").drop(
        "_one"
    )


def iqr_outliers(df: DataFrame, cols: list[str] = OUTLIER_COLUMNS, k: float = 1.5) -> DataFrame:
    """Per column, the fences Q1 − k·IQR and Q3 + k·IQR and the values strictly outside them."""
    return _outlier_counts(df, cols, k, exact=True)


def approx_iqr_outliers(df: DataFrame, cols: list[str] = OUTLIER_COLUMNS, k: float = 1.5) -> DataFrame:
    """``iqr_outliers`` with sketched quartiles; the counts are exact for the fences returned."""
    return _outlier_counts(df, cols, k, exact=False)


def iqr_outlier_rows(df: DataFrame, cols: list[str] = OUTLIER_COLUMNS, k: float = 1.5, id_col: str = "id") -> DataFrame:
    """Every row and column whose value lies strictly outside the column's fences."""
    fences = _fences(df, cols, k, exact=True)
    joined = _attach(df.select(id_col, *cols), fences)
    flagged = F.array(
        *[
            F.when(
                _double(c).isNotNull() & _outside(_double(c), i),
                F.struct(F.lit(c).alias("column_name"), _double(c).alias("value")),
            )
            for i, c in enumerate(cols)
        ]
    )
    return joined.select(F.col(id_col).alias("id"), F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("o")).select(
        "id", "o.column_name", "o.value"
    )


def value_counts(df: DataFrame, col: str, k: int | None = None, name: str = "shipments") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first; ties by value. Top ``k`` if given."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    if k is None:
        return counts
    return counts.orderBy(F.col(name).desc(), F.col(col).asc()).limit(k)


def _bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``v`` in [lo, hi], the top edge in the last bin.

    The first guess from scaling is corrected against the edges themselves,
    computed as lo + i·(hi − lo)/bins, so values on an edge land in the
    bin that starts there.
    """
    width = hi - lo

    def edge(i: Column) -> Column:
        return lo + i.cast("double") * width / F.lit(float(bins))

    guess = F.floor((v - lo) / width * F.lit(float(bins))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    down = F.when(v < edge(guess), guess - 1).otherwise(guess)
    up = F.when((v >= edge(down + 1)) & (down < bins - 1), down + 1).otherwise(down)
    return F.when(width > 0, up + 1).otherwise(F.lit(bins))


def _histogram(values: DataFrame, bins: int, spark: SparkSession, to_output) -> DataFrame:
    bounds = values.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.count("v").alias("_n"))
    binned = _attach(values, bounds).select(_bin_index(F.col("v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edged = _attach(grid, bounds).where(F.col("_n") > 0)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    lo = F.col("_lo") + (F.col("bin") - 1).cast("double") * width
    hi = F.col("_lo") + F.col("bin").cast("double") * width
    out = edged.join(counts, "bin", "left")
    return out.select(
        "bin",
        to_output(lo).alias("lo"),
        to_output(hi).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of the non-NULL values: every bin, empty ones included."""
    values = df.select(_double(col).alias("v")).where(F.col("v").isNotNull())
    return _histogram(values, bins, df.sparkSession, lambda x: x)


def log_histogram(df: DataFrame, col: str, bins: int = 40) -> DataFrame:
    """Histogram with bins of equal width in log10 space over the positive values; edges in units."""
    positive = df.where(F.col(col) > 0).select(F.log10(_double(col)).alias("v"))
    return _histogram(positive, bins, df.sparkSession, lambda x: F.pow(F.lit(10.0), x))


def _density(values: DataFrame, points: int, bins: int, to_output) -> DataFrame:
    """Gaussian kernel density on an even grid, with Scott's-rule bandwidth s·n^(−1/5).

    Values are first counted per distinct value, then each distinct value
    adds its weighted kernel to every grid point; the per-point sums are
    combined map-side before the shuffle, so the cost is linear in the
    distinct values and never pairs values with each other.
    """
    stats = values.agg(
        F.min("v").alias("_lo"),
        F.max("v").alias("_hi"),
        F.count("v").alias("n"),
        F.stddev_samp("v").alias("s"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda j: F.col("_lo") + j.cast("double") * step)
    joined = _attach(distinct, stats).where(F.col("h").isNotNull())
    contributions = joined.select(
        F.posexplode(
            F.transform(grid, lambda x: F.col("w").cast("double") * F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2.0))
        ).alias("j", "k")
    )
    sums = contributions.groupBy("j").agg(F.sum("k").alias("k"))
    out = _attach(sums, stats)
    x = F.col("_lo") + F.col("j").cast("double") * step
    density = F.col("k") / (F.col("n").cast("double") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    bin_width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return out.select(
        (F.col("j") + 1).cast("int").alias("point"),
        to_output(x).alias("x"),
        density.alias("density"),
        (density * F.col("n").cast("double") * bin_width).alias("scaled_count"),
    )


def density(df: DataFrame, col: str, points: int = 200, bins: int = 40) -> DataFrame:
    """Kernel density of the non-NULL values, scaled to overlay a ``bins``-bin histogram."""
    values = df.select(_double(col).alias("v")).where(F.col("v").isNotNull())
    return _density(values, points, bins, lambda x: x)


def log_density(df: DataFrame, col: str, points: int = 200, bins: int = 40) -> DataFrame:
    """Kernel density fitted in log10 space over the positive values; x reported in units."""
    values = df.where(F.col(col) > 0).select(F.log10(_double(col)).alias("v"))
    return _density(values, points, bins, lambda x: F.pow(F.lit(10.0), x))


def correlation_matrix(df: DataFrame, cols: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, each over the rows where both are present.

    Each row becomes one for each column, which is compared with the
    columns from it on; the lower triangle mirrors the upper one. NULL
    where a pair has fewer than two rows or a constant column.
    """
    n = len(cols)
    # Column i meets column i + k as the k-th of its others, NULL past the last.
    rows = F.array(*(
        F.struct(F.lit(i).alias("i"), _double(cols[i]).alias("x"), *(
            (_double(cols[i + k]) if i + k < n else F.lit(None).cast("double")).alias(f"y{k}") for k in range(n)
        )) for i in range(n)
    ))
    by_column = df.select(F.inline(rows)).groupBy("i").agg(*(round_half_even(pearson("x", f"y{k}"), 2).alias(f"c{k}") for k in range(n)))
    pairs = F.array(*(F.struct((F.col("i") + k).alias("j"), F.col(f"c{k}").alias("corr")) for k in range(n)))
    corr = by_column.select("i", F.inline(pairs))
    spark = df.sparkSession
    grid = literal_rows(
        spark,
        [(a, b, cols[a], cols[b]) for a in range(len(cols)) for b in range(len(cols))],
        "a int, b int, col_a string, col_b string",
    )
    keyed = grid.withColumn("i", F.least("a", "b")).withColumn("j", F.greatest("a", "b"))
    return keyed.join(corr, ["i", "j"], "left").select("col_a", "col_b", "corr")


def top_correlations(df: DataFrame, cols: list[str] = CORRELATION_COLUMNS, k: int = 5) -> DataFrame:
    """The ``k`` strongest distinct pairs by absolute rounded correlation, sign kept.

    Each pair is named later column first; ties go to the pair whose
    second, then first, column comes earlier in ``cols``.
    """
    return strongest_pairs(correlation_matrix(df, cols), cols, k)


def strongest_pairs(matrix: DataFrame, cols: list[str] = CORRELATION_COLUMNS, k: int = 5) -> DataFrame:
    """``top_correlations`` from the rows of a ``correlation_matrix`` of ``cols``."""
    position = {c: i for i, c in enumerate(cols)}

    def pos(c: str) -> Column:
        expr = F.lit(None).cast("int")
        for name, i in position.items():
            expr = F.when(F.col(c) == name, F.lit(i)).otherwise(expr)
        return expr

    pairs = matrix.withColumn("_a", pos("col_a")).withColumn("_b", pos("col_b"))
    return (
        pairs.where((F.col("_a") > F.col("_b")) & F.col("corr").isNotNull())
        .orderBy(F.abs("corr").desc(), F.col("_b").asc(), F.col("_a").asc())
        .limit(k)
        .select("col_a", "col_b", "corr")
    )


# Reference SQL for DuckDB over a ``clean`` relation holding the clean fact table.

TOP_COUNTRIES_SQL = """
SELECT country, count(*) AS shipments FROM clean WHERE country IS NOT NULL
GROUP BY country ORDER BY shipments DESC, country ASC LIMIT 10"""

SHIPMENT_MODE_COUNTS_SQL = """
SELECT shipment_mode, count(*) AS shipments FROM clean WHERE shipment_mode IS NOT NULL GROUP BY shipment_mode"""

TOP_PRODUCT_GROUPS_SQL = """
SELECT product_group, count(*) AS shipments FROM clean WHERE product_group IS NOT NULL
GROUP BY product_group ORDER BY shipments DESC, product_group ASC LIMIT 5"""


def _sql_long(cols: list[str], relation: str = "clean") -> str:
    return "\nUNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, CAST({c} AS DECIMAL(38,6)) AS d FROM {relation}"
        for i, c in enumerate(cols)
    )


DESCRIBE_NUMERIC_SQL = f"""
WITH l AS ({_sql_long(DESCRIBE_COLUMNS)})
SELECT column_name, count(v) AS count,
       round_even(CAST(sum(d) / count(d) AS DOUBLE), 2) AS mean, round_even(stddev_samp(v), 2) AS std,
       round_even(min(v), 2) AS min, round_even(quantile_cont(v, 0.25), 2) AS q25,
       round_even(quantile_cont(v, 0.5), 2) AS q50, round_even(quantile_cont(v, 0.75), 2) AS q75,
       round_even(max(v), 2) AS max
FROM l GROUP BY pos, column_name"""

IQR_OUTLIERS_SQL = f"""
WITH l AS ({_sql_long(OUTLIER_COLUMNS)}),
f AS (
  SELECT pos, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(v) AS n
  FROM l GROUP BY pos, column_name
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f)
SELECT b.column_name, lower, upper, count(CASE WHEN v < lower OR v > upper THEN 1 END) AS outliers, n AS non_null
FROM b JOIN l USING (pos) GROUP BY b.pos, b.column_name, lower, upper, n"""

IQR_OUTLIER_ROWS_SQL = f"""
WITH l AS (
  {" UNION ALL ".join(f"SELECT id, {i} AS pos, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM clean" for i, c in enumerate(OUTLIER_COLUMNS))}
),
b AS (
  SELECT pos, quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lower,
         quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS upper
  FROM l GROUP BY pos
)
SELECT id, column_name, v AS value FROM l JOIN b USING (pos) WHERE v < lower OR v > upper"""


def _sql_missing(cols: list[str], relation: str) -> str:
    counts = "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing_count, count(*) AS n FROM {relation}" for c in cols
    )
    return f"""
SELECT column_name, missing_count, round_even(CAST(missing_count AS DOUBLE) / CAST(n AS DOUBLE) * 100.0, 2) AS missing_pct
FROM ({counts}) WHERE missing_count > 0"""


MISSING_SUMMARY_SQL = _sql_missing(
    [
        "id", "project_code", "pq_number", "po_so_number", "asn_dn_number", "country", "managed_by", "fulfill_via",
        "vendor_inco_term", "shipment_mode", "pq_first_sent_to_client_date", "po_sent_to_vendor_date",
        "scheduled_delivery_date", "delivered_to_client_date", "delivery_recorded_date", "product_group",
        "sub_classification", "vendor", "item_description", "molecule_test_type", "brand", "dosage", "dosage_form",
        "unit_of_measure_per_pack", "line_item_quantity", "line_item_value", "pack_price", "unit_price",
        "manufacturing_site", "first_line_designation", "weight_kilograms", "freight_cost_usd",
        "line_item_insurance_usd", "planned_lead_time_days", "actual_lead_time_days", "is_on_time",
        "freight_pct_of_value", "freight_cost_per_kg",
    ],
    "clean",
)


def _sql_pairs(cols: list[str]) -> str:
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            x, y = f"CAST({cols[lo]} AS DOUBLE)", f"CAST({cols[hi]} AS DOUBLE)"
            both = f"{cols[lo]} IS NOT NULL AND {cols[hi]} IS NOT NULL"
            rows.append(
                f"SELECT {i} AS a, {j} AS b, '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN count(*) < 2 OR var_samp({x}) = 0 OR var_samp({y}) = 0 THEN NULL "
                f"ELSE round_even(corr({x}, {y}), 2) END AS corr FROM clean WHERE {both}"
            )
    return "\nUNION ALL ".join(rows)


CORRELATION_MATRIX_SQL = f"SELECT col_a, col_b, corr FROM ({_sql_pairs(CORRELATION_COLUMNS)})"

TOP_CORRELATIONS_SQL = f"""
SELECT col_a, col_b, corr FROM ({_sql_pairs(CORRELATION_COLUMNS)})
WHERE a > b AND corr IS NOT NULL ORDER BY abs(corr) DESC, b ASC, a ASC LIMIT 5"""

def _sql_histogram(value: str, where: str, edge: str) -> str:
    return f"""
WITH v AS (SELECT {value} AS v FROM clean WHERE {where}),
m AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
g AS (
  SELECT v, lo, hi, hi - lo AS w,
         least(greatest(CAST(floor((v - lo) / (hi - lo) * 40.0) AS INTEGER), 0), 39) AS guess
  FROM v, m WHERE hi > lo
),
d AS (SELECT *, CASE WHEN v < lo + (guess * w) / 40.0 THEN guess - 1 ELSE guess END AS down FROM g),
u AS (SELECT CASE WHEN v >= lo + ((down + 1) * w) / 40.0 AND down < 39 THEN down + 2 ELSE down + 1 END AS bin FROM d
      UNION ALL SELECT 40 FROM v, m WHERE hi = lo),
c AS (SELECT bin, count(*) AS n FROM u GROUP BY bin)
SELECT CAST(b AS INTEGER) AS bin, {edge.format("lo + CAST(b - 1 AS DOUBLE) * ((hi - lo) / 40.0)")} AS lo,
       {edge.format("lo + CAST(b AS DOUBLE) * ((hi - lo) / 40.0)")} AS hi, coalesce(c.n, 0) AS n
FROM m, range(1, 41) t(b) LEFT JOIN c ON c.bin = t.b WHERE m.n > 0"""


LEAD_TIME_HISTOGRAM_SQL = _sql_histogram(
    "CAST(actual_lead_time_days AS DOUBLE)", "actual_lead_time_days IS NOT NULL", "{}"
)

UNIT_PRICE_LOG_HISTOGRAM_SQL = _sql_histogram("log10(CAST(unit_price AS DOUBLE))", "unit_price > 0", "pow(10.0, {})")


def _sql_table_profile(schema) -> str:
    rows = "\nUNION ALL ".join(
        f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count({f.name}) AS non_null, count(*) AS row_count FROM clean"
        for i, f in enumerate(schema.fields)
    )
    return f"SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null, row_count FROM ({rows})"


RAW_MISSING_SUMMARY_SQL = _sql_missing(RAW_COLUMNS, "shipment_lines")

TABLE_PROFILE_SQL = _sql_table_profile(CLEAN_SCHEMA)
