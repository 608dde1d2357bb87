"""Rankings, shares and the executive summary built on the KPI aggregates.

These work on the small KPI results, never on the fact table row by row.
Single-row figures such as an average of country rates are attached with
a broadcast join on a constant key: the broadcast side is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.derive import QUANTITY_TIERS
from cargolens.functions.numeric import round_ratio
from cargolens.operators import kpi

RATE = kpi.RATE


def _attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left").drop(
        "_one"
    )


def _mean_as_double(c: Column | str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return (F.sum(x) / F.count(x)).cast("double")


def country_otd_vs_average(countries: DataFrame, min_shipments: int | None = None) -> DataFrame:
    """Each country's rate beside the unweighted mean of the rounded country rates.

    With ``min_shipments`` only countries with at least that many lines
    appear and count toward the mean.
    """
    countries = countries.select("country", "total_shipments", RATE)
    if min_shipments is not None:
        countries = countries.where(F.col("total_shipments") >= min_shipments)
    average = countries.agg(_mean_as_double(RATE).alias("avg_country_rate"))
    return _attach_row(countries, average)


def _rank(order: list[Column]) -> Column:
    # The modes are a handful of groups, so one ordering window over them is cheap.
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def mode_rankings(modes: DataFrame, freight: DataFrame) -> DataFrame:
    """Modes ranked by on-time rate, mean lead time and freight share, each descending."""
    modes = modes.select("shipment_mode", RATE, "avg_lead_time_days")
    freight = freight.select(
        F.col("shipment_mode").alias("_mode"), "avg_freight_pct_of_value"
    )
    joined = modes.join(freight, modes["shipment_mode"].eqNullSafe(freight["_mode"]), "left").drop("_mode")
    key = F.col("shipment_mode").asc_nulls_last()
    return joined.select(
        "shipment_mode",
        RATE,
        "avg_lead_time_days",
        "avg_freight_pct_of_value",
        _rank([F.col(RATE).desc_nulls_last(), key]).alias("rank_on_time"),
        _rank([F.col("avg_lead_time_days").desc_nulls_last(), key]).alias("rank_lead_time"),
        _rank([F.col("avg_freight_pct_of_value").desc_nulls_last(), key]).alias("rank_freight_pct"),
    )


def _vendor_value_order() -> list[Column]:
    return [F.col("total_order_value_usd").desc_nulls_first(), F.col("vendor").asc_nulls_last()]


def top_vendors(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest order value, with their scorecard.

    A vendor with no known value leads, as in the scorecard's own order.
    """
    return scorecard.orderBy(*_vendor_value_order()).limit(k)


def spend_share_by_product_group(spend: DataFrame) -> DataFrame:
    """Spend per product group, summed from the rounded pair totals, and its share of all spend."""
    groups = (
        spend
        .groupBy("product_group")
        .agg(F.sum("total_spend").cast(T.DecimalType(22, 2)).alias("total_spend"))
    )
    grand = groups.agg(F.sum("total_spend").alias("_grand"))
    with_grand = _attach_row(groups, grand)
    share = round_ratio(F.col("total_spend") * F.lit(100), F.col("_grand"), 1).cast("double")
    return with_grand.select("product_group", "total_spend", share.alias("share_pct"))


def combo_label(country: Column, mode: Column, vendor: Column) -> Column:
    """'country / mode / vendor', NULL if any part is NULL; '' stays empty text."""
    sep = F.lit(" / ")
    return F.concat(country, sep, mode, sep, vendor)


def top_late_drivers(drivers: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` combinations with the most late lines, with a readable label."""
    top = kpi.most_late(drivers, k)
    return top.withColumn("combo_label", combo_label(F.col("country"), F.col("shipment_mode"), F.col("vendor")))


# Quadrant names for price against reliability, relative to the group means.
BEST_VALUE = "Best Value"
PREMIUM = "Premium Vendors"
BUDGET = "Budget / Low Performance"
HIGHEST_RISK = "Highest Risk"


def vendor_quadrants(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Place the top ``k`` vendors by value in price and reliability quadrants.

    The means are the unweighted means of those vendors' own figures; a
    value equal to a mean counts as high. Bubble size is the vendor's value
    relative to the largest of them, times 2000.
    """
    top = top_vendors(scorecard, k).select("vendor", "avg_unit_price", RATE, "total_order_value_usd")
    means = top.agg(
        _mean_as_double("avg_unit_price").alias("_mean_price"),
        _mean_as_double(RATE).alias("_mean_rate"),
        F.max("total_order_value_usd").alias("_max_value"),
    )
    joined = _attach_row(top, means)
    price_high = F.col("avg_unit_price").cast("double") >= F.col("_mean_price")
    rate_high = F.col(RATE).cast("double") >= F.col("_mean_rate")
    quadrant = (
        F.when(F.col("avg_unit_price").isNull() | F.col(RATE).isNull(), F.lit(None).cast("string"))
        .when(~price_high & rate_high, BEST_VALUE)
        .when(price_high & rate_high, PREMIUM)
        .when(~price_high & ~rate_high, BUDGET)
        .otherwise(HIGHEST_RISK)
    )
    bubble = F.try_divide(F.col("total_order_value_usd").cast("double"), F.col("_max_value").cast("double")) * 2000.0
    return joined.select(
        "vendor", "avg_unit_price", RATE, "total_order_value_usd", quadrant.alias("quadrant"), bubble.alias("bubble_size")
    )


def tier_order(tier: Column) -> Column:
    """1-based numeric position of a quantity tier label."""
    expr = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(QUANTITY_TIERS, start=1))):
        expr = F.when(tier == label, F.lit(i)).otherwise(expr)
    return expr


def price_tier_bands(tiers: DataFrame) -> DataFrame:
    """Quantity tiers in numeric order with mean unit price ± one standard deviation."""
    dec = T.DecimalType(18, 2)
    return tiers.select(
        "quantity_tier",
        tier_order(F.col("quantity_tier")).alias("tier_order"),
        "total_shipments",
        "avg_unit_price",
        "unit_price_stddev",
        (F.col("avg_unit_price") - F.col("unit_price_stddev")).cast(dec).alias("band_low"),
        (F.col("avg_unit_price") + F.col("unit_price_stddev")).cast(dec).alias("band_high"),
    )


def spend_by_country_product(spend: DataFrame) -> DataFrame:
    """Spend regrouped by country and product group from the rounded pair totals."""
    return (
        spend
        .groupBy("country", "product_group")
        .agg(F.sum("total_spend").cast(T.DecimalType(22, 2)).alias("total_spend"))
    )


def late_combos_by_vendor(drivers: DataFrame) -> DataFrame:
    """Per vendor, the number of country and mode combinations with late lines."""
    return drivers.groupBy("vendor").agg(F.count(F.lit(1)).alias("combos"))


def _order_key(order: list[Column]) -> Column:
    return F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])


def _pick(df: DataFrame, value: str, order: list[Column], name: str) -> DataFrame:
    """One-row frame holding ``value`` of the first row of ``df`` in ``order``; NULL if empty."""
    return df.agg(F.min_by(F.col(value), _order_key(order)).alias(name))


def _desc(c: str) -> Column:
    return -F.col(c)


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def kpi_summary(
    overall: DataFrame, countries: DataFrame, freight: DataFrame, scorecard: DataFrame, drivers: DataFrame, correlation: DataFrame
) -> DataFrame:
    """One row of headline findings: delivery, cost, vendor, late drivers and pricing.

    Each pick is a min over an ordering key on a small KPI result; ties go
    to the group key ascending, NULL last. Picks without a candidate are
    NULL, and the top vendor is 'N/A' when there is no vendor at all.
    """
    countries = countries.where(F.col(RATE).isNotNull())
    best = _pick(countries, "country", [_desc(RATE), *_nulls_last("country")], "best_country")
    worst = _pick(countries, "country", [F.col(RATE), *_nulls_last("country")], "worst_country")
    freight = freight.where(F.col("avg_freight_pct_of_value").isNotNull())
    cheapest = _pick(
        freight, "shipment_mode", [F.col("avg_freight_pct_of_value"), *_nulls_last("shipment_mode")], "cheapest_mode"
    )
    value_order = [F.col("total_order_value_usd").isNotNull(), _desc("total_order_value_usd"), *_nulls_last("vendor")]
    vendor = scorecard.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit("N/A"))
        .otherwise(F.min_by(F.col("vendor"), _order_key(value_order)))
        .alias("top_vendor")
    )
    late = drivers.withColumn(
        "_label", combo_label(F.col("country"), F.col("shipment_mode"), F.col("vendor"))
    )
    late_order = [
        _desc("late_shipments"),
        *_nulls_last("country"),
        *_nulls_last("shipment_mode"),
        *_nulls_last("vendor"),
    ]
    late_pick = late.agg(F.min_by(F.struct("_label", "late_shipments"), _order_key(late_order)).alias("_w")).select(
        F.col("_w._label").alias("top_late_combo"), F.col("_w.late_shipments").alias("top_late_count")
    )
    out = overall.withColumnRenamed(RATE, "overall_otd_pct")
    for part in (best, worst, cheapest, vendor, late_pick, correlation):
        out = _attach_row(out, part)
    return out.select(
        "overall_otd_pct",
        "best_country",
        "worst_country",
        "cheapest_mode",
        "top_vendor",
        "top_late_combo",
        "top_late_count",
        "quantity_price_correlation",
    )


# Reference SQL for DuckDB over a ``clean`` relation holding the clean fact
# table, built on the KPI statements of ``cargolens.operators.kpi``.

COUNTRY_OTD_VS_AVERAGE_SQL = f"""
WITH c AS ({kpi.OTD_BY_COUNTRY_SQL})
SELECT country, total_shipments, on_time_delivery_rate_pct,
       (SELECT avg(CAST(on_time_delivery_rate_pct AS DOUBLE)) FROM c) AS avg_country_rate
FROM c"""

COUNTRY_OTD_VS_AVERAGE_MIN50_SQL = f"""
WITH c AS (SELECT * FROM ({kpi.OTD_BY_COUNTRY_SQL}) WHERE total_shipments >= 50)
SELECT country, total_shipments, on_time_delivery_rate_pct,
       (SELECT avg(CAST(on_time_delivery_rate_pct AS DOUBLE)) FROM c) AS avg_country_rate
FROM c"""

TOP_VENDORS_SQL = f"""
SELECT * FROM ({kpi.VENDOR_SCORECARD_SQL})
ORDER BY total_order_value_usd DESC NULLS FIRST, vendor ASC NULLS LAST LIMIT 10"""

SPEND_SHARE_BY_PRODUCT_GROUP_SQL = f"""
WITH g AS (
  SELECT product_group, CAST(sum(total_spend) AS DECIMAL(22,2)) AS total_spend
  FROM ({kpi.SPEND_BY_PRODUCT_COUNTRY_SQL}) GROUP BY product_group
), t AS (SELECT sum(total_spend) AS grand FROM g)
SELECT product_group, total_spend,
       CASE WHEN total_spend IS NULL OR grand IS NULL OR grand = 0 THEN NULL
            ELSE sign(total_spend * grand) * ((2 * abs(CAST(total_spend * 100 AS HUGEINT)) * 1000 + abs(CAST(grand * 100 AS HUGEINT)))
                 // (2 * abs(CAST(grand * 100 AS HUGEINT)))) / 10.0 END AS share_pct
FROM g, t"""

TOP_LATE_DRIVERS_SQL = f"""
SELECT *, country || ' / ' || shipment_mode || ' / ' || vendor AS combo_label
FROM ({kpi.LATE_SHIPMENT_DRIVERS_SQL})
ORDER BY late_shipments DESC, country ASC NULLS LAST, shipment_mode ASC NULLS LAST, vendor ASC NULLS LAST LIMIT 15"""

PRICE_TIER_BANDS_SQL = f"""
SELECT quantity_tier,
       CASE quantity_tier WHEN 'Under 1,000' THEN 1 WHEN '1,000 - 4,999' THEN 2 WHEN '5,000 - 9,999' THEN 3
            WHEN '10,000 -24,999' THEN 4 WHEN '25,000+' THEN 5 END AS tier_order,
       total_shipments, avg_unit_price, unit_price_stddev,
       CAST(avg_unit_price - unit_price_stddev AS DECIMAL(18,2)) AS band_low,
       CAST(avg_unit_price + unit_price_stddev AS DECIMAL(18,2)) AS band_high
FROM ({kpi.QUANTITY_VS_PRICE_SQL})"""

SPEND_BY_COUNTRY_PRODUCT_SQL = f"""
SELECT country, product_group, CAST(sum(total_spend) AS DECIMAL(22,2)) AS total_spend
FROM ({kpi.SPEND_BY_PRODUCT_COUNTRY_SQL}) GROUP BY country, product_group"""

LATE_COMBOS_BY_VENDOR_SQL = f"""
SELECT vendor, count(*) AS combos FROM ({kpi.LATE_SHIPMENT_DRIVERS_SQL}) GROUP BY vendor"""

MODE_RANKINGS_SQL = f"""
WITH m AS ({kpi.OTD_BY_SHIPMENT_MODE_SQL}),
f AS ({kpi.FREIGHT_EFFICIENCY_BY_MODE_SQL}),
j AS (
  SELECT m.shipment_mode, m.on_time_delivery_rate_pct, m.avg_lead_time_days, f.avg_freight_pct_of_value
  FROM m LEFT JOIN f ON m.shipment_mode IS NOT DISTINCT FROM f.shipment_mode
)
SELECT *,
  CAST(row_number() OVER (ORDER BY on_time_delivery_rate_pct DESC NULLS LAST, shipment_mode ASC NULLS LAST) AS INTEGER) AS rank_on_time,
  CAST(row_number() OVER (ORDER BY avg_lead_time_days DESC NULLS LAST, shipment_mode ASC NULLS LAST) AS INTEGER) AS rank_lead_time,
  CAST(row_number() OVER (ORDER BY avg_freight_pct_of_value DESC NULLS LAST, shipment_mode ASC NULLS LAST) AS INTEGER) AS rank_freight_pct
FROM j"""

VENDOR_QUADRANTS_SQL = f"""
WITH t AS ({TOP_VENDORS_SQL}),
m AS (
  SELECT avg(CAST(avg_unit_price AS DOUBLE)) AS mp, avg(CAST(on_time_delivery_rate_pct AS DOUBLE)) AS mr,
         max(total_order_value_usd) AS mx FROM t
)
SELECT vendor, avg_unit_price, on_time_delivery_rate_pct, total_order_value_usd,
  CASE WHEN avg_unit_price IS NULL OR on_time_delivery_rate_pct IS NULL THEN NULL
       WHEN avg_unit_price < mp AND on_time_delivery_rate_pct >= mr THEN 'Best Value'
       WHEN avg_unit_price >= mp AND on_time_delivery_rate_pct >= mr THEN 'Premium Vendors'
       WHEN avg_unit_price < mp AND on_time_delivery_rate_pct < mr THEN 'Budget / Low Performance'
       ELSE 'Highest Risk' END AS quadrant,
  CAST(total_order_value_usd AS DOUBLE) / CAST(mx AS DOUBLE) * 2000 AS bubble_size
FROM t, m"""

KPI_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM ({kpi.OTD_BY_COUNTRY_SQL}) WHERE on_time_delivery_rate_pct IS NOT NULL),
f AS (SELECT * FROM ({kpi.FREIGHT_EFFICIENCY_BY_MODE_SQL}) WHERE avg_freight_pct_of_value IS NOT NULL),
v AS ({kpi.VENDOR_SCORECARD_SQL}),
l AS ({kpi.LATE_SHIPMENT_DRIVERS_SQL})
SELECT
  ({kpi.OTD_OVERALL_SQL}) AS overall_otd_pct,
  (SELECT country FROM c ORDER BY on_time_delivery_rate_pct DESC, country ASC NULLS LAST LIMIT 1) AS best_country,
  (SELECT country FROM c ORDER BY on_time_delivery_rate_pct ASC, country ASC NULLS LAST LIMIT 1) AS worst_country,
  (SELECT shipment_mode FROM f ORDER BY avg_freight_pct_of_value ASC, shipment_mode ASC NULLS LAST LIMIT 1) AS cheapest_mode,
  CASE WHEN (SELECT count(*) FROM v) = 0 THEN 'N/A'
       ELSE (SELECT vendor FROM v ORDER BY total_order_value_usd DESC NULLS FIRST, vendor ASC NULLS LAST LIMIT 1) END AS top_vendor,
  (SELECT country || ' / ' || shipment_mode || ' / ' || vendor FROM l
   ORDER BY late_shipments DESC, country ASC NULLS LAST, shipment_mode ASC NULLS LAST, vendor ASC NULLS LAST LIMIT 1) AS top_late_combo,
  (SELECT late_shipments FROM l
   ORDER BY late_shipments DESC, country ASC NULLS LAST, shipment_mode ASC NULLS LAST, vendor ASC NULLS LAST LIMIT 1) AS top_late_count,
  ({kpi.QUANTITY_PRICE_CORRELATION_SQL}) AS quantity_price_correlation"""
