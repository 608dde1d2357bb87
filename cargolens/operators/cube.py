"""KPIs sliced by any mix of dimensions, and countries compared with what their vendors and modes do elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.numeric import WIDE, count_yes

#: The cube's dimensions, each with the flag that is true where it is taken as a whole.
DIMENSIONS = {"country": "all_countries", "shipment_mode": "all_modes", "product_group": "all_product_groups"}


def yearly_kpi_cube(clean: DataFrame) -> DataFrame:
    """Lines, value and punctuality for each order year and each mix of country, mode and product group, beside the year before.

    A dimension taken as a whole is NULL and its flag true; a NULL value of
    its own has the flag false. Lines are summed up by all dimensions once,
    and the totals are built from these sums. The year before is NULL where
    it has no such row.
    """
    ordered = clean.where("po_sent_to_vendor_date IS NOT NULL")
    finest = ordered.groupBy(F.year("po_sent_to_vendor_date").alias("order_year"), *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("line_item_value").cast(WIDE)).alias("_value"),
        F.count("is_on_time").alias("_judged"), count_yes("is_on_time").alias("_yes"),
    )
    # One expansion for the eight mixes, after most rows are gone.
    sets = [[d for k, d in enumerate(DIMENSIONS) if mix >> k & 1] for mix in range(1 << len(DIMENSIONS))]
    grouped = finest.groupingSets([[F.col("order_year"), *map(F.col, s)] for s in sets], "order_year", *DIMENSIONS).agg(
        *(F.grouping(d).cast("boolean").alias(flag) for d, flag in DIMENSIONS.items()),
        F.sum("_lines").alias("shipments"), F.round(F.sum("_value"), 2).cast("decimal(22,2)").alias("total_value_usd"),
        F.sum("_judged").alias("judged_shipments"), F.sum("_yes").alias("on_time_shipments"),
    )
    keys = [c for d, flag in DIMENSIONS.items() for c in (flag, d)]
    # A mix's years meet by grouping, where NULL equals NULL.
    years = F.map_from_entries(F.collect_list(F.struct("order_year", F.struct("shipments", "total_value_usd", "judged_shipments", "on_time_shipments"))))
    rows = grouped.groupBy(*keys).agg(years.alias("_years")).select(*keys, "_years", F.explode("_years").alias("order_year", "_now"))
    before = F.try_element_at("_years", F.col("order_year") - 1)
    return rows.select(
        "order_year", *keys, "_now.*", before["shipments"].alias("prev_year_shipments"), before["total_value_usd"].alias("prev_year_value_usd")
    )


def country_delay_attribution(clean: DataFrame) -> DataFrame:
    """For each country its on-time lines, and how many there would be if its vendors and modes did as well as in other countries.

    A line is comparable if its vendor and mode serve another country too.
    The others' share is the vendor's and mode's total less the country's
    own part, so no line is joined with other lines. NULL and '' are
    values of their own.
    """
    own = clean.where("is_on_time IS NOT NULL").groupBy("country", "vendor", "shipment_mode").agg(
        F.count(F.lit(1)).alias("n"), count_yes("is_on_time").alias("yes")
    )
    # One row for each country that a vendor and mode serve.
    totals = own.groupBy("vendor", "shipment_mode").agg(
        F.sum("n").alias("all_n"), F.sum("yes").alias("all_yes"), F.collect_list(F.struct("country", "n", "yes")).alias("served")
    )
    shares = totals.select("all_n", "all_yes", F.inline("served")).withColumn("others", F.col("all_n") - F.col("n"))
    comparable = F.col("others") > 0
    expected = F.col("n") * (F.col("all_yes") - F.col("yes")) / F.when(comparable, F.col("others"))
    return shares.groupBy("country").agg(
        F.sum("n").alias("judged_lines"), F.sum(F.when(comparable, F.col("n")).otherwise(0)).alias("comparable_lines"),
        F.sum(F.when(comparable, F.col("yes")).otherwise(0)).alias("on_time_lines"),
        F.coalesce(F.sum(expected), F.lit(0.0)).alias("expected_on_time_lines"),
    )


# Both in DuckDB over a ``clean`` relation.
YEARLY_KPI_CUBE_SQL = """
WITH cube AS (
  SELECT year(po_sent_to_vendor_date) AS order_year, grouping(country) = 1 AS all_countries, country, grouping(shipment_mode) = 1 AS all_modes,
         shipment_mode, grouping(product_group) = 1 AS all_product_groups, product_group, count(*) AS shipments,
         round(sum(line_item_value), 2) AS total_value_usd, count(is_on_time) AS judged_shipments,
         count(*) FILTER (is_on_time = 'YES') AS on_time_shipments
  FROM clean WHERE po_sent_to_vendor_date IS NOT NULL
  GROUP BY year(po_sent_to_vendor_date), CUBE (country, shipment_mode, product_group))
SELECT c.*, p.shipments AS prev_year_shipments, p.total_value_usd AS prev_year_value_usd
FROM cube c LEFT JOIN cube p ON p.order_year = c.order_year - 1
  AND p.all_countries = c.all_countries AND p.all_modes = c.all_modes AND p.all_product_groups = c.all_product_groups
  AND p.country IS NOT DISTINCT FROM c.country AND p.shipment_mode IS NOT DISTINCT FROM c.shipment_mode
  AND p.product_group IS NOT DISTINCT FROM c.product_group"""

COUNTRY_DELAY_ATTRIBUTION_SQL = """
WITH judged AS (SELECT country, vendor, shipment_mode, is_on_time = 'YES' AS ok FROM clean WHERE is_on_time IS NOT NULL),
groups AS (SELECT country, vendor, shipment_mode, count(*) AS n, count(*) FILTER (ok) AS yes FROM judged GROUP BY ALL),
compared AS (
  SELECT a.country, a.n, a.yes, sum(b.n) AS other_n, sum(b.yes) AS other_yes
  FROM groups a LEFT JOIN groups b ON a.vendor IS NOT DISTINCT FROM b.vendor AND a.shipment_mode IS NOT DISTINCT FROM b.shipment_mode
    AND a.country IS DISTINCT FROM b.country
  GROUP BY a.country, a.vendor, a.shipment_mode, a.n, a.yes)
SELECT country, sum(n) AS judged_lines, coalesce(sum(n) FILTER (other_n > 0), 0) AS comparable_lines,
       coalesce(sum(yes) FILTER (other_n > 0), 0) AS on_time_lines,
       coalesce(sum(CAST(n AS DOUBLE) * other_yes / other_n) FILTER (other_n > 0), 0) AS expected_on_time_lines
FROM compared GROUP BY country"""
