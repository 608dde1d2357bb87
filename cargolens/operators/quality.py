"""Data-quality checks on the raw extract and the clean fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.numeric import round_ratio
from cargolens.functions.parse import is_placeholder_measure
from cargolens.functions.text import title_case
from cargolens.schema import MEASURE_COLUMNS

# Clean columns whose missing values the quality report counts, with the
# metric suffixes it uses for them.
_NULL_CHECKS = [
    ("weight_kilograms", "null_weight_rows", "nullpct_weights"),
    ("freight_cost_usd", "null_freight_rows", "nullpct_freight"),
    ("unit_price", "null_price_rows", "nullpct_price"),
    ("line_item_quantity", "null_qty_rows", "nullpct_qty"),
]


def quality_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Ten metrics: raw and clean row counts, then missing count and share per checked column.

    One aggregation over each table; shares are of clean rows, to 2 places.
    """
    value = T.DecimalType(20, 2)
    counts = clean.agg(
        F.count(F.lit(1)).alias("clean_row_count"),
        *[F.count_if(F.col(c).isNull()).alias(rows) for c, rows, _ in _NULL_CHECKS],
    )
    raw_count = raw.agg(F.count(F.lit(1)).alias("raw_row_count"))
    both = raw_count.withColumn("_one", F.lit(1)).join(F.broadcast(counts.withColumn("_one", F.lit(1))), "_one")
    metrics = [("raw_row_count", F.col("raw_row_count")), ("clean_row_count", F.col("clean_row_count"))]
    for _, rows, pct in _NULL_CHECKS:
        metrics.append((rows, F.col(rows)))
        metrics.append((pct, round_ratio(F.col(rows) * F.lit(100), F.col("clean_row_count"), 2)))
    structs = [F.struct(F.lit(name).alias("metric"), expr.cast(value).alias("value")) for name, expr in metrics]
    return both.select(F.inline(F.array(*structs)))


def placeholder_value_counts(raw: DataFrame, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Raw weight and freight texts that cleaning turns into NULL, with their row counts."""
    flagged = F.array(
        *[F.when(is_placeholder_measure(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in cols]
    )
    exploded = raw.select(F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("p")).select("p.*")
    return exploded.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Each distinct raw country text with its cleaned name and row count.

    Counting comes first, so the title-casing runs once per distinct text.
    """
    counts = raw.where(F.col("country").isNotNull()).groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("raw_country", title_case(F.col("raw_country")).alias("clean_country"), "rows")


# Reference SQL for DuckDB. The report reads ``shipment_lines`` and a
# ``clean`` relation holding the clean fact table; the others read
# ``shipment_lines`` only.

SHIPMENT_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(CASE WHEN weight_kilograms IS NULL THEN 1 END) AS w, count(CASE WHEN freight_cost_usd IS NULL THEN 1 END) AS f,
         count(CASE WHEN unit_price IS NULL THEN 1 END) AS p, count(CASE WHEN line_item_quantity IS NULL THEN 1 END) AS q
  FROM clean
),
pct AS (
  SELECT *, CASE WHEN n = 0 THEN NULL ELSE ((2 * w * 10000 + n) // (2 * n)) / 100.0 END AS wp,
            CASE WHEN n = 0 THEN NULL ELSE ((2 * f * 10000 + n) // (2 * n)) / 100.0 END AS fp,
            CASE WHEN n = 0 THEN NULL ELSE ((2 * p * 10000 + n) // (2 * n)) / 100.0 END AS pp,
            CASE WHEN n = 0 THEN NULL ELSE ((2 * q * 10000 + n) // (2 * n)) / 100.0 END AS qp
  FROM c
)
SELECT 'raw_row_count' AS metric, CAST((SELECT count(*) FROM shipment_lines) AS DECIMAL(20,2)) AS value
UNION ALL SELECT 'clean_row_count', CAST(n AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'null_weight_rows', CAST(w AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'nullpct_weights', CAST(wp AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'null_freight_rows', CAST(f AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'nullpct_freight', CAST(fp AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'null_price_rows', CAST(p AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'nullpct_price', CAST(pp AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'null_qty_rows', CAST(q AS DECIMAL(20,2)) FROM pct
UNION ALL SELECT 'nullpct_qty', CAST(qp AS DECIMAL(20,2)) FROM pct"""

PLACEHOLDER_VALUE_COUNTS_SQL = """
SELECT column_name, raw_value, count(*) AS rows FROM (
  SELECT 'weight_kilograms' AS column_name, weight_kilograms AS raw_value FROM shipment_lines
  WHERE weight_kilograms IS NOT NULL AND NOT regexp_full_match(weight_kilograms, '[0-9.]+')
  UNION ALL
  SELECT 'freight_cost_usd', freight_cost_usd FROM shipment_lines
  WHERE freight_cost_usd IS NOT NULL AND NOT regexp_full_match(freight_cost_usd, '[0-9.]+')
) GROUP BY column_name, raw_value"""

COUNTRY_NAME_VARIANTS_SQL = """
SELECT country AS raw_country,
       array_to_string(list_transform(regexp_extract_all(trim(country, ' '), '[\\p{L}\\p{Nd}]+|[^\\p{L}\\p{Nd}]+'),
                       lambda x: upper(x[1]) || lower(x[2:])), '') AS clean_country,
       count(*) AS rows
FROM shipment_lines WHERE country IS NOT NULL GROUP BY country"""
