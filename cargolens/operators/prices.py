"""Unit prices far from what the same product usually costs.

Quartiles are exact for every product at once. No task holds a whole
product: its distinct prices are counted, dealt to tasks by ranges of
(product, price), and ranked with a carry from the ranges before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.session import work_dir

QUARTILE = T.DecimalType(20, 8)

#: Lines of one product are joined with its quartiles in so many tasks.
SPREAD = 16


def quartiles_by_group(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact quartiles of a decimal column for every group: the group's column, q1, median, q3.

    The p-quantile of n sorted values sits at position (n - 1) * p from 0,
    between its two neighbours in proportion. NULL groups and values are
    left out.
    """
    work_dir(values.sparkSession)
    known = values.select(F.col(group).alias("_g"), F.col(value).alias("_v")).where("_g IS NOT NULL AND _v IS NOT NULL")
    counts = known.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_n"))
    # Stored once: the ranges are read twice and must be the same both times.
    ranged = counts.repartitionByRange("_g", "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row for each group and range, so few for any group.
    parts = ranged.groupBy("_g", "_part").agg(F.sum("_n").alias("_own"))
    whole = Window.partitionBy("_g")
    before = F.sum("_own").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    carried = parts.select("_g", "_part", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_own").over(whole).alias("_all"))
    so_far = F.sum("_n").over(Window.partitionBy("_g", "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranged.withColumn("_end", so_far).join(carried, ["_g", "_part"]).withColumn("_end", F.col("_end") + F.col("_before"))

    def at(position: str) -> Column:
        """The value that holds the 0-based ``position``."""
        return F.max(F.when(F.expr(f"{position} >= _end - _n AND {position} < _end"), F.col("_v")))

    low = [at(f"((_all - 1) * {k} div 4)") for k in (1, 2, 3)]
    high = [at(f"least((_all - 1) * {k} div 4 + 1, _all - 1)") for k in (1, 2, 3)]
    found = ranked.groupBy("_g").agg(
        F.max("_all").alias("_all"), *(x.alias(f"_low{k}") for k, x in enumerate(low, 1)), *(x.alias(f"_high{k}") for k, x in enumerate(high, 1))
    )
    quartiles = [
        F.expr(f"(4 * _low{k} + (_high{k} - _low{k}) * CAST((_all - 1) * {k} % 4 AS INT)) * 0.25").cast(QUARTILE).alias(name)
        for k, name in enumerate(("q1", "median", "q3"), 1)
    ]
    return found.select(F.col("_g").alias(group), *quartiles)


def pct_difference(value: Column, base: Column) -> Column:
    """100 * (value - base) / base, rounded half away from zero to 2 places; NULL for a base of zero."""
    change, size = value - base, F.abs(base)
    exact = F.call_function("div", F.abs(change) * 20_000 + size, size * 2).cast(T.DecimalType(22, 0)) / 100
    # Beyond what a long quotient holds, the last digit may differ by the decimal type's own rounding.
    wide = F.round(F.abs(change) / size * 100, 2)
    fits = F.abs(change).cast("double") < size.cast("double") * 1e14
    sign = F.signum(change * F.signum(base)).cast("int")
    return F.when(base != 0, F.when(fits, exact).otherwise(wide) * sign).cast(T.DecimalType(24, 2))


def price_outliers(clean: DataFrame) -> DataFrame:
    """Clean lines whose unit price lies outside the product's quartiles by over 1.5 times their distance.

    A product is an item description, whoever sells it. A price equal to a
    bound is no outlier. Each row names the product's median price and how
    far the line's price is from it.
    """
    salt = F.pmod(F.xxhash64("id", "vendor", "unit_price"), F.lit(SPREAD)).cast("int")
    lines = clean.select("id", "item_description", "vendor", "unit_price", salt.alias("_salt")).where("unit_price IS NOT NULL")
    quartiles = quartiles_by_group(lines, "item_description", "unit_price")
    spread = quartiles.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    far = "unit_price < q1 - 1.5 * (q3 - q1) OR unit_price > q3 + 1.5 * (q3 - q1)"
    return lines.join(spread, ["item_description", "_salt"]).where(far).select(
        "id", "item_description", "vendor", "unit_price", F.col("median").alias("median_unit_price"),
        pct_difference(F.col("unit_price"), F.col("median")).alias("pct_from_median"),
    )


# The same lines in DuckDB over a ``clean`` relation.
PRICE_OUTLIERS_SQL = """
WITH priced AS (
  SELECT id, item_description, vendor, unit_price,
         row_number() OVER (PARTITION BY item_description ORDER BY unit_price) - 1 AS r,
         count(*) OVER (PARTITION BY item_description) AS n
  FROM clean WHERE item_description IS NOT NULL AND unit_price IS NOT NULL),
neighbours AS (
  SELECT item_description, any_value(n) AS n, k,
         max(CAST(unit_price * 1000000 AS HUGEINT)) FILTER (r = (n - 1) * k // 4) AS low,
         max(CAST(unit_price * 1000000 AS HUGEINT)) FILTER (r = least((n - 1) * k // 4 + 1, n - 1)) AS high
  FROM priced, (VALUES (1), (2), (3)) AS quarters(k) GROUP BY item_description, k),
quartiles AS (
  SELECT item_description, max(q) FILTER (k = 1) AS q1, max(q) FILTER (k = 2) AS q2, max(q) FILTER (k = 3) AS q3
  FROM (SELECT item_description, k, 100 * low + 25 * (high - low) * ((n - 1) * k % 4) AS q FROM neighbours) GROUP BY 1),
compared AS (SELECT *, CAST(unit_price * 1000000 AS HUGEINT) * 100 AS p FROM priced JOIN quartiles USING (item_description))
SELECT id, item_description, vendor, unit_price, CAST(q2 / 100000000 AS DECIMAL(20,8)) AS median_unit_price,
       CAST(sign(p - q2) * sign(q2) * ((20000 * abs(p - q2) + abs(q2)) // nullif(2 * abs(q2), 0)) / 100 AS DECIMAL(24,2)) AS pct_from_median
FROM compared WHERE 2 * p < 2 * q1 - 3 * (q3 - q1) OR 2 * p > 2 * q3 + 3 * (q3 - q1)"""
