"""KPI aggregations over the clean fact table.

Every function takes the clean DataFrame and returns an aggregate. Group
keys keep NULL and '' apart and compare text exactly. Means, sums and
rates are exact and rounded once, half away from zero. Each aggregation is
a partial aggregation on the executors followed by one shuffle of the
partial results, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolens.functions.derive import quantity_tier
from cargolens.functions.numeric import (
    count_yes,
    exact_mean,
    exact_sum,
    on_time_rate,
    pearson,
    rate_from_counts,
    round_ratio,
    rounded_stddev,
)

RATE = "on_time_delivery_rate_pct"


def _one_decimal(c: Column | str) -> Column:
    return exact_mean(c, 1)


def otd_overall(clean: DataFrame) -> DataFrame:
    """Overall on-time delivery rate: one row, NULL when no line has a known flag."""
    return clean.agg(on_time_rate().alias(RATE))


def otd_by_country(clean: DataFrame) -> DataFrame:
    """Shipments, on-time shipments and on-time rate per destination country."""
    return clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_yes("is_on_time").alias("on_time_shipments"),
        on_time_rate().alias(RATE),
    )


def otd_by_shipment_mode(clean: DataFrame) -> DataFrame:
    """On-time rate and mean actual lead time per shipment mode."""
    return clean.groupBy("shipment_mode").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        on_time_rate().alias(RATE),
        _one_decimal("actual_lead_time_days").alias("avg_lead_time_days"),
    )


def _variance(df: DataFrame) -> Column:
    return F.col("actual_lead_time_days") - F.col("planned_lead_time_days")


def lead_time_summary(clean: DataFrame) -> DataFrame:
    """Mean planned and actual lead time and schedule variance over lines with both."""
    both = clean.where(F.col("planned_lead_time_days").isNotNull() & F.col("actual_lead_time_days").isNotNull())
    return both.agg(
        _one_decimal("planned_lead_time_days").alias("avg_planned_lead_time_days"),
        _one_decimal("actual_lead_time_days").alias("avg_actual_lead_time_days"),
        _one_decimal(_variance(both)).alias("avg_schedule_variance_days"),
    )


def freight_efficiency_by_mode(clean: DataFrame) -> DataFrame:
    """Freight as a share of value, cost per kilogram and total freight per mode.

    Only lines with a freight percentage count; the percentage mean is of
    the per-line values as stored, already rounded to 2 places.
    """
    return (
        clean.where(F.col("freight_pct_of_value").isNotNull())
        .groupBy("shipment_mode")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            exact_mean("freight_pct_of_value", 2).alias("avg_freight_pct_of_value"),
            exact_mean("freight_cost_per_kg", 2).alias("avg_freight_cost_per_kg"),
            exact_sum("freight_cost_usd", 2).alias("total_freight_cost"),
        )
    )


def vendor_scorecard(clean: DataFrame, min_orders: int | None = None) -> DataFrame:
    """Line count, order value, on-time rate, mean unit price and its volatility per vendor.

    With ``min_orders`` only vendors with at least that many lines are kept.
    """
    card = clean.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("total_orders"),
        exact_sum("line_item_value", 2).alias("total_order_value_usd"),
        on_time_rate().alias(RATE),
        exact_mean("unit_price", 2).alias("avg_unit_price"),
        rounded_stddev("unit_price", 2).alias("unit_price_volatility"),
    )
    if min_orders is not None:
        card = card.where(F.col("total_orders") >= min_orders)
    return card


def spend_by_product_country(clean: DataFrame) -> DataFrame:
    """Line count, total value and mean unit price per product group and country."""
    return clean.groupBy("product_group", "country").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        exact_sum("line_item_value", 2).alias("total_spend"),
        exact_mean("unit_price", 2).alias("avg_unit_price"),
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Line count, order value and mean lead time by the month the order was sent.

    Months without orders are absent rather than zero.
    """
    return (
        clean.where(F.col("po_sent_to_vendor_date").isNotNull())
        .groupBy(F.trunc("po_sent_to_vendor_date", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            exact_sum("line_item_value", 2).alias("total_value_usd"),
            _one_decimal("actual_lead_time_days").alias("avg_lead_time_days"),
        )
    )


def late_shipment_drivers(clean: DataFrame) -> DataFrame:
    """Late lines and mean days late per country, mode and vendor combination.

    Every late line counts; only lines with both lead times add to the mean.
    """
    late = clean.where(F.col("is_on_time") == "NO")
    return late.groupBy("country", "shipment_mode", "vendor").agg(
        F.count(F.lit(1)).alias("late_shipments"),
        _one_decimal(_variance(late)).alias("avg_days_late"),
    )


def most_late(drivers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``late_shipment_drivers`` with the most late lines; ties by the keys, NULL last."""
    return drivers.orderBy(
        F.col("late_shipments").desc(),
        F.col("country").asc_nulls_last(),
        F.col("shipment_mode").asc_nulls_last(),
        F.col("vendor").asc_nulls_last(),
    ).limit(k)


def quantity_vs_price(clean: DataFrame) -> DataFrame:
    """Line count, mean and deviation of unit price per order-quantity tier."""
    priced = clean.where(F.col("line_item_quantity").isNotNull() & F.col("unit_price").isNotNull())
    return priced.groupBy(quantity_tier("line_item_quantity").alias("quantity_tier")).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        exact_mean("unit_price", 2).alias("avg_unit_price"),
        rounded_stddev("unit_price", 2).alias("unit_price_stddev"),
    )


def quantity_price_correlation(clean: DataFrame) -> DataFrame:
    """Pearson correlation of quantity and unit price to 3 places; one row."""
    priced = clean.where(F.col("line_item_quantity").isNotNull() & F.col("unit_price").isNotNull())
    return priced.agg(F.round(pearson("line_item_quantity", "unit_price"), 3).alias("quantity_price_correlation"))


def otd_by_country_mode(clean: DataFrame) -> DataFrame:
    """On-time delivery for each destination country and shipment mode pair."""
    return clean.groupBy("country", "shipment_mode").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_yes("is_on_time").alias("on_time_shipments"),
        on_time_rate().alias(RATE),
    )


def otd_by_vendor_mode(clean: DataFrame) -> DataFrame:
    """On-time delivery for each vendor and shipment mode pair.

    Set beside the vendor scorecard, it tells a supplier that is late on
    every mode from a mode that is late for every supplier.
    """
    return clean.groupBy("vendor", "shipment_mode").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_yes("is_on_time").alias("on_time_shipments"),
        on_time_rate().alias(RATE),
    )


def freight_cost_trend_by_mode(clean: DataFrame) -> DataFrame:
    """Mean freight cost per kilogram per shipment mode and order month.

    Only lines with a cost per kilogram count; months without such lines
    are absent. It shows whether the premium of a fast mode moves over time.
    """
    priced = clean.where(F.col("freight_cost_per_kg").isNotNull() & F.col("po_sent_to_vendor_date").isNotNull())
    return priced.groupBy(
        F.trunc("po_sent_to_vendor_date", "month").alias("order_month"), "shipment_mode"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_mean("freight_cost_per_kg", 2).alias("avg_freight_cost_per_kg"),
    )


def monthly_otd_rate(clean: DataFrame) -> DataFrame:
    """On-time delivery by the month deliveries were scheduled."""
    return (
        clean.where(F.col("scheduled_delivery_date").isNotNull())
        .groupBy(F.trunc("scheduled_delivery_date", "month").alias("delivery_month"))
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            F.count("is_on_time").alias("known_flags"),
            count_yes("is_on_time").alias("on_time_shipments"),
            on_time_rate().alias(RATE),
        )
    )


def vendor_lead_time_slip(clean: DataFrame) -> DataFrame:
    """Per vendor: lines, late lines, and planned against actual lead time."""
    both = F.col("planned_lead_time_days").isNotNull() & F.col("actual_lead_time_days").isNotNull()
    return clean.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_on_time") == "NO").alias("late_lines"),
        _one_decimal(F.when(both, F.col("planned_lead_time_days"))).alias("avg_planned_lead_time_days"),
        _one_decimal(F.when(both, F.col("actual_lead_time_days"))).alias("avg_actual_lead_time_days"),
        _one_decimal(F.when(both, _variance(clean))).alias("avg_schedule_variance_days"),
    )


def freight_by_mode_above_value(clean: DataFrame, threshold: float = 10000) -> DataFrame:
    """Freight per shipment mode over lines whose value is strictly above ``threshold`` dollars."""
    limit = F.lit(str(threshold)).cast(T.DecimalType(18, 6))
    return (
        clean.where(F.col("line_item_value") > limit)
        .groupBy("shipment_mode")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count("freight_cost_usd").alias("freight_known"),
            exact_sum("freight_cost_usd", 2).alias("total_freight_cost"),
        )
    )


def worst_vendor_per_country(clean: DataFrame, min_known: int = 1) -> DataFrame:
    """For each country, the vendor with the lowest on-time rate.

    Vendors with fewer than ``min_known`` known flags are skipped. Ties go
    to more known flags, then the vendor name, NULL last. The pick is a
    grouped min over an ordering key, so no country's vendors are gathered
    in one place.
    """
    per_vendor = (
        clean.groupBy("country", "vendor")
        .agg(F.count("is_on_time").alias("known_flags"), count_yes("is_on_time").alias("_yes"))
        .where((F.col("known_flags") >= F.lit(max(min_known, 1))))
        .withColumn(RATE, rate_from_counts(F.col("_yes"), F.col("known_flags")))
    )
    order = F.struct(
        F.col(RATE),
        (-F.col("known_flags")).alias("fewer_flags"),
        F.col("vendor").isNull().alias("null_vendor"),
        F.col("vendor"),
    )
    picked = per_vendor.groupBy("country").agg(
        F.min_by(F.struct("vendor", "known_flags", RATE), order).alias("w")
    )
    return picked.select("country", "w.vendor", "w.known_flags", f"w.{RATE}")


def cost_per_kg_vs_ocean(clean: DataFrame, base_mode: str = "Ocean") -> DataFrame:
    """Mean freight cost per kilogram per mode and its ratio to the Ocean mean."""
    means = (
        clean.where(F.col("freight_cost_per_kg").isNotNull())
        .groupBy("shipment_mode")
        .agg(exact_mean("freight_cost_per_kg", 2).alias("avg_freight_cost_per_kg"))
    )
    base = means.where(F.col("shipment_mode") == base_mode).select(
        F.lit(1).alias("_one"), F.col("avg_freight_cost_per_kg").alias("_base")
    )
    joined = means.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one", "left")
    return joined.select(
        "shipment_mode",
        "avg_freight_cost_per_kg",
        round_ratio(F.col("avg_freight_cost_per_kg"), F.col("_base"), 2).alias("ratio_to_ocean"),
    )


def monthly_trend_yoy(clean: DataFrame) -> DataFrame:
    """Monthly trend beside the same month a year earlier and the change in value.

    The earlier month is found by date, not by position, since months
    without orders are absent.
    """
    trend = monthly_trend(clean).select("order_month", "shipment_count", "total_value_usd")
    prev = trend.select(
        F.add_months("order_month", 12).alias("order_month"),
        F.col("shipment_count").alias("prev_year_shipment_count"),
        F.col("total_value_usd").alias("prev_year_value_usd"),
    )
    joined = trend.join(prev, "order_month", "left")
    change = round_ratio(
        (F.col("total_value_usd") - F.col("prev_year_value_usd")) * F.lit(100), F.col("prev_year_value_usd"), 2
    )
    return joined.select(
        "order_month",
        "shipment_count",
        "total_value_usd",
        "prev_year_shipment_count",
        "prev_year_value_usd",
        change.alias("value_change_pct"),
    )


def top_vendor_spend_share(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vendors with the highest order value and their share of all spend."""
    exact = F.sum(F.col("line_item_value"))
    vendors = (
        clean.groupBy("vendor")
        .agg(exact.alias("_exact"))
        .where(F.col("_exact").isNotNull())
        .withColumn("total_order_value_usd", F.round("_exact", 2).cast(T.DecimalType(22, 2)))
    )
    top = vendors.orderBy(F.col("_exact").desc(), F.col("vendor").asc_nulls_last()).limit(k)
    grand = clean.agg(exact.alias("_grand")).withColumn("_one", F.lit(1))
    # The window spans only the k rows left after the limit.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("_exact").desc(), F.col("vendor").asc_nulls_last()))
    )
    joined = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one")
    return joined.select(
        F.col("rank").cast("int").alias("rank"),
        "vendor",
        "total_order_value_usd",
        round_ratio(F.col("_exact") * F.lit(100), F.col("_grand"), 2).cast(T.DecimalType(5, 2)).alias("share_pct"),
    )


def at_risk_shipments(clean: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open lines already past their scheduled delivery date on ``as_of``."""
    day = F.lit(str(as_of)).cast("date")
    return clean.where(
        F.col("delivered_to_client_date").isNull()
        & F.col("scheduled_delivery_date").isNotNull()
        & (F.col("scheduled_delivery_date") < day)
    ).select(
        "id",
        "country",
        "vendor",
        "shipment_mode",
        "scheduled_delivery_date",
        F.datediff(day, F.col("scheduled_delivery_date")).cast("int").alias("days_overdue"),
    )


# Reference SQL for DuckDB. Each statement reads a ``clean`` relation holding
# the clean fact table and states what the matching function returns, with
# exact integer arithmetic for every rounded mean and rate.


def _sql_mean(c: str, places: int) -> str:
    s = f"sum(CAST(CAST({c} AS DECIMAL(38,6)) * 1000000 AS HUGEINT))"
    n = f"count({c}) * 1000000"
    return (
        f"CASE WHEN count({c}) = 0 THEN NULL ELSE CAST(sign({s}) * ((2 * abs({s}) * {10**places} + {n}) // (2 * {n})) "
        f"/ {float(10**places)} AS DECIMAL(18,{places})) END"
    )


def _sql_sum(c: str) -> str:
    return f"CAST(round(sum(CAST({c} AS DECIMAL(38,6))), 2) AS DECIMAL(22,2))"


def _sql_rate(flag: str = "is_on_time") -> str:
    yes, known = f"count(CASE WHEN {flag} = 'YES' THEN 1 END)", f"count({flag})"
    return f"CASE WHEN {known} = 0 THEN NULL ELSE CAST(((2 * {yes} * 10000 + {known}) // (2 * {known})) / 100.0 AS DECIMAL(5,2)) END"


def _sql_sd(c: str) -> str:
    return f"CAST(round(stddev_samp(CAST({c} AS DOUBLE)), 2) AS DECIMAL(18,2))"


OTD_OVERALL_SQL = f"SELECT {_sql_rate()} AS on_time_delivery_rate_pct FROM clean"

OTD_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS total_shipments, count(CASE WHEN is_on_time = 'YES' THEN 1 END) AS on_time_shipments,
       {_sql_rate()} AS on_time_delivery_rate_pct
FROM clean GROUP BY country"""

OTD_BY_SHIPMENT_MODE_SQL = f"""
SELECT shipment_mode, count(*) AS total_shipments, {_sql_rate()} AS on_time_delivery_rate_pct,
       {_sql_mean("actual_lead_time_days", 1)} AS avg_lead_time_days
FROM clean GROUP BY shipment_mode"""

LEAD_TIME_SUMMARY_SQL = f"""
SELECT {_sql_mean("planned_lead_time_days", 1)} AS avg_planned_lead_time_days,
       {_sql_mean("actual_lead_time_days", 1)} AS avg_actual_lead_time_days,
       {_sql_mean("actual_lead_time_days - planned_lead_time_days", 1)} AS avg_schedule_variance_days
FROM clean WHERE planned_lead_time_days IS NOT NULL AND actual_lead_time_days IS NOT NULL"""

FREIGHT_EFFICIENCY_BY_MODE_SQL = f"""
SELECT shipment_mode, count(*) AS shipments, {_sql_mean("freight_pct_of_value", 2)} AS avg_freight_pct_of_value,
       {_sql_mean("freight_cost_per_kg", 2)} AS avg_freight_cost_per_kg, {_sql_sum("freight_cost_usd")} AS total_freight_cost
FROM clean WHERE freight_pct_of_value IS NOT NULL GROUP BY shipment_mode"""

_VENDOR_SCORECARD_SELECT = f"""
SELECT vendor, count(*) AS total_orders, {_sql_sum("line_item_value")} AS total_order_value_usd,
       {_sql_rate()} AS on_time_delivery_rate_pct, {_sql_mean("unit_price", 2)} AS avg_unit_price,
       {_sql_sd("unit_price")} AS unit_price_volatility
FROM clean GROUP BY vendor"""

VENDOR_SCORECARD_SQL = _VENDOR_SCORECARD_SELECT

VENDOR_SCORECARD_MIN_ORDERS_SQL = _VENDOR_SCORECARD_SELECT + " HAVING count(*) >= 10"

SPEND_BY_PRODUCT_COUNTRY_SQL = f"""
SELECT product_group, country, count(*) AS total_shipments, {_sql_sum("line_item_value")} AS total_spend,
       {_sql_mean("unit_price", 2)} AS avg_unit_price
FROM clean GROUP BY product_group, country"""

MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', po_sent_to_vendor_date) AS DATE) AS order_month, count(*) AS shipment_count,
       {_sql_sum("line_item_value")} AS total_value_usd, {_sql_mean("actual_lead_time_days", 1)} AS avg_lead_time_days
FROM clean WHERE po_sent_to_vendor_date IS NOT NULL GROUP BY 1"""

LATE_SHIPMENT_DRIVERS_SQL = f"""
SELECT country, shipment_mode, vendor, count(*) AS late_shipments,
       {_sql_mean("actual_lead_time_days - planned_lead_time_days", 1)} AS avg_days_late
FROM clean WHERE is_on_time = 'NO' GROUP BY country, shipment_mode, vendor"""

LATE_SHIPMENT_DRIVERS_TOP20_SQL = (
    LATE_SHIPMENT_DRIVERS_SQL
    + " ORDER BY late_shipments DESC, country ASC NULLS LAST, shipment_mode ASC NULLS LAST, vendor ASC NULLS LAST LIMIT 20"
)

QUANTITY_VS_PRICE_SQL = f"""
SELECT CASE WHEN line_item_quantity < 1000 THEN 'Under 1,000' WHEN line_item_quantity < 5000 THEN '1,000 - 4,999'
            WHEN line_item_quantity < 10000 THEN '5,000 - 9,999' WHEN line_item_quantity < 25000 THEN '10,000 -24,999'
            ELSE '25,000+' END AS quantity_tier,
       count(*) AS total_shipments, {_sql_mean("unit_price", 2)} AS avg_unit_price, {_sql_sd("unit_price")} AS unit_price_stddev
FROM clean WHERE line_item_quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1"""

QUANTITY_PRICE_CORRELATION_SQL = """
SELECT CASE WHEN count(*) < 2 OR var_samp(CAST(line_item_quantity AS DOUBLE)) = 0 OR var_samp(CAST(unit_price AS DOUBLE)) = 0
            THEN NULL ELSE round(corr(CAST(line_item_quantity AS DOUBLE), CAST(unit_price AS DOUBLE)), 3) END
       AS quantity_price_correlation
FROM clean WHERE line_item_quantity IS NOT NULL AND unit_price IS NOT NULL"""

OTD_BY_COUNTRY_MODE_SQL = f"""
SELECT country, shipment_mode, count(*) AS total_shipments, count(CASE WHEN is_on_time = 'YES' THEN 1 END) AS on_time_shipments,
       {_sql_rate()} AS on_time_delivery_rate_pct
FROM clean GROUP BY country, shipment_mode"""

MONTHLY_OTD_RATE_SQL = f"""
SELECT CAST(date_trunc('month', scheduled_delivery_date) AS DATE) AS delivery_month, count(*) AS total_shipments,
       count(is_on_time) AS known_flags, count(CASE WHEN is_on_time = 'YES' THEN 1 END) AS on_time_shipments,
       {_sql_rate()} AS on_time_delivery_rate_pct
FROM clean WHERE scheduled_delivery_date IS NOT NULL GROUP BY 1"""

VENDOR_LEAD_TIME_SLIP_SQL = f"""
SELECT vendor, count(*) AS lines, count(CASE WHEN is_on_time = 'NO' THEN 1 END) AS late_lines,
       {_sql_mean("CASE WHEN actual_lead_time_days IS NOT NULL THEN planned_lead_time_days END", 1)} AS avg_planned_lead_time_days,
       {_sql_mean("CASE WHEN planned_lead_time_days IS NOT NULL THEN actual_lead_time_days END", 1)} AS avg_actual_lead_time_days,
       {_sql_mean("actual_lead_time_days - planned_lead_time_days", 1)} AS avg_schedule_variance_days
FROM clean GROUP BY vendor"""

FREIGHT_BY_MODE_ABOVE_VALUE_SQL = f"""
SELECT shipment_mode, count(*) AS shipments, count(freight_cost_usd) AS freight_known,
       {_sql_sum("freight_cost_usd")} AS total_freight_cost
FROM clean WHERE line_item_value > 10000 GROUP BY shipment_mode"""

AT_RISK_SHIPMENTS_SQL = """
SELECT id, country, vendor, shipment_mode, scheduled_delivery_date,
       CAST(datediff('day', scheduled_delivery_date, DATE '2024-01-01') AS INTEGER) AS days_overdue
FROM clean WHERE delivered_to_client_date IS NULL AND scheduled_delivery_date < DATE '2024-01-01'"""

WORST_VENDOR_PER_COUNTRY_SQL = """
WITH v AS (
  SELECT country, vendor, count(is_on_time) AS known_flags,
         CASE WHEN count(is_on_time) = 0 THEN NULL ELSE CAST(((2 * count(CASE WHEN is_on_time = 'YES' THEN 1 END) * 10000
              + count(is_on_time)) // (2 * count(is_on_time))) / 100.0 AS DECIMAL(5,2)) END AS on_time_delivery_rate_pct
  FROM clean GROUP BY country, vendor HAVING count(is_on_time) >= 1
)
SELECT country, vendor, known_flags, on_time_delivery_rate_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY country
         ORDER BY on_time_delivery_rate_pct ASC, known_flags DESC, vendor ASC NULLS LAST) AS r FROM v)
WHERE r = 1"""

COST_PER_KG_VS_OCEAN_SQL = f"""
WITH m AS (
  SELECT shipment_mode, {_sql_mean("freight_cost_per_kg", 2)} AS avg_freight_cost_per_kg
  FROM clean WHERE freight_cost_per_kg IS NOT NULL GROUP BY shipment_mode
), o AS (SELECT avg_freight_cost_per_kg AS base FROM m WHERE shipment_mode = 'Ocean')
SELECT shipment_mode, avg_freight_cost_per_kg,
  CASE WHEN base IS NULL OR base = 0 THEN NULL
       ELSE CAST(sign(avg_freight_cost_per_kg * base) * ((2 * abs(CAST(avg_freight_cost_per_kg * 100 AS HUGEINT)) * 100
            + abs(CAST(base * 100 AS HUGEINT))) // (2 * abs(CAST(base * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(18,2)) END
       AS ratio_to_ocean
FROM m LEFT JOIN o ON true"""

TOP_VENDOR_SPEND_SHARE_SQL = """
WITH v AS (
  SELECT vendor, sum(CAST(line_item_value AS DECIMAL(38,6))) AS s FROM clean GROUP BY vendor HAVING s IS NOT NULL
), g AS (SELECT sum(CAST(line_item_value AS DECIMAL(38,6))) AS grand FROM clean),
top AS (SELECT *, row_number() OVER (ORDER BY s DESC, vendor ASC NULLS LAST) AS rank FROM v ORDER BY s DESC, vendor ASC NULLS LAST LIMIT 5)
SELECT CAST(rank AS INTEGER) AS rank, vendor, CAST(round(s, 2) AS DECIMAL(22,2)) AS total_order_value_usd,
  CASE WHEN grand IS NULL OR grand = 0 THEN NULL
       ELSE CAST(sign(s * grand) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) * 10000 + abs(CAST(grand * 1000000 AS HUGEINT)))
            // (2 * abs(CAST(grand * 1000000 AS HUGEINT)))) / 100.0 AS DECIMAL(5,2)) END AS share_pct
FROM top, g"""

MONTHLY_TREND_YOY_SQL = f"""
WITH t AS ({MONTHLY_TREND_SQL})
SELECT t.order_month, t.shipment_count, t.total_value_usd, p.shipment_count AS prev_year_shipment_count,
       p.total_value_usd AS prev_year_value_usd,
       CASE WHEN p.total_value_usd IS NULL OR p.total_value_usd = 0 OR t.total_value_usd IS NULL THEN NULL
            ELSE CAST(sign((t.total_value_usd - p.total_value_usd) * p.total_value_usd)
                 * ((2 * abs(CAST((t.total_value_usd - p.total_value_usd) * 100 AS HUGEINT)) * 10000
                 + abs(CAST(p.total_value_usd * 100 AS HUGEINT))) // (2 * abs(CAST(p.total_value_usd * 100 AS HUGEINT)))) / 100.0
                 AS DECIMAL(18,2)) END AS value_change_pct
FROM t LEFT JOIN t AS p ON p.order_month = CAST(t.order_month - INTERVAL 12 MONTH AS DATE)"""

OTD_BY_VENDOR_MODE_SQL = f"""
SELECT vendor, shipment_mode, count(*) AS total_shipments, count(CASE WHEN is_on_time = 'YES' THEN 1 END) AS on_time_shipments,
       {_sql_rate()} AS on_time_delivery_rate_pct
FROM clean GROUP BY vendor, shipment_mode"""

FREIGHT_COST_TREND_BY_MODE_SQL = f"""
SELECT CAST(date_trunc('month', po_sent_to_vendor_date) AS DATE) AS order_month, shipment_mode, count(*) AS lines,
       {_sql_mean("freight_cost_per_kg", 2)} AS avg_freight_cost_per_kg
FROM clean WHERE freight_cost_per_kg IS NOT NULL AND po_sent_to_vendor_date IS NOT NULL GROUP BY 1, 2"""
