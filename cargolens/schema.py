"""Declared schemas of the shipment tables.

The raw extract keeps every field as text so that dirty values load; the
clean fact table has typed columns plus five derived ones. Both schemas
are fixed here and never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 raw columns of one shipment line item, in load order.
RAW_COLUMNS = [
    "id",
    "project_code",
    "pq_number",
    "po_so_number",
    "asn_dn_number",
    "country",
    "managed_by",
    "fulfill_via",
    "vendor_inco_term",
    "shipment_mode",
    "pq_first_sent_to_client_date",
    "po_sent_to_vendor_date",
    "scheduled_delivery_date",
    "delivered_to_client_date",
    "delivery_recorded_date",
    "product_group",
    "sub_classification",
    "vendor",
    "item_description",
    "molecule_test_type",
    "brand",
    "dosage",
    "dosage_form",
    "unit_of_measure_per_pack",
    "line_item_quantity",
    "line_item_value",
    "pack_price",
    "unit_price",
    "manufacturing_site",
    "first_line_designation",
    "weight_kilograms",
    "freight_cost_usd",
    "line_item_insurance_usd",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[1:]]
)

# Raw columns whose text, compared exactly, identifies one line item.
DEDUPE_KEYS = [
    "project_code",
    "pq_number",
    "po_so_number",
    "item_description",
    "line_item_value",
]

# The other columns that the KPIs and the numeric profiles are computed from.
MEASURED_COLUMNS = [
    "country",
    "shipment_mode",
    "product_group",
    "vendor",
    "po_sent_to_vendor_date",
    "scheduled_delivery_date",
    "delivered_to_client_date",
    "line_item_quantity",
    "pack_price",
    "unit_price",
    "weight_kilograms",
    "freight_cost_usd",
]

# Text columns that are trimmed and turn blank into NULL.
BLANK_TO_NULL_COLUMNS = [
    "project_code",
    "pq_number",
    "po_so_number",
    "asn_dn_number",
    "managed_by",
    "fulfill_via",
    "shipment_mode",
    "product_group",
    "sub_classification",
    "item_description",
    "molecule_test_type",
    "brand",
    "dosage",
    "dosage_form",
    "manufacturing_site",
    "first_line_designation",
]

# Text columns that are trimmed and title-cased; a blank stays ''.
TITLE_CASE_COLUMNS = ["country", "vendor"]

DATE_COLUMNS = [
    "pq_first_sent_to_client_date",
    "po_sent_to_vendor_date",
    "scheduled_delivery_date",
    "delivered_to_client_date",
    "delivery_recorded_date",
]

# Money columns parsed as trimmed decimal numbers.
MONEY_COLUMNS = ["line_item_value", "pack_price", "unit_price", "line_item_insurance_usd"]

# Columns kept only when the untrimmed text is digits and dots.
MEASURE_COLUMNS = ["weight_kilograms", "freight_cost_usd"]

# Columns whose text must parse in a strict build.
CHECKED_COLUMNS = [*DATE_COLUMNS, "unit_of_measure_per_pack", *MONEY_COLUMNS, *MEASURE_COLUMNS]

DECIMAL = T.DecimalType(18, 6)
RATIO = T.DecimalType(18, 2)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("project_code", T.StringType(), True),
        T.StructField("pq_number", T.StringType(), True),
        T.StructField("po_so_number", T.StringType(), True),
        T.StructField("asn_dn_number", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("managed_by", T.StringType(), True),
        T.StructField("fulfill_via", T.StringType(), True),
        T.StructField("vendor_inco_term", T.StringType(), True),
        T.StructField("shipment_mode", T.StringType(), True),
        T.StructField("pq_first_sent_to_client_date", T.DateType(), True),
        T.StructField("po_sent_to_vendor_date", T.DateType(), True),
        T.StructField("scheduled_delivery_date", T.DateType(), True),
        T.StructField("delivered_to_client_date", T.DateType(), True),
        T.StructField("delivery_recorded_date", T.DateType(), True),
        T.StructField("product_group", T.StringType(), True),
        T.StructField("sub_classification", T.StringType(), True),
        T.StructField("vendor", T.StringType(), True),
        T.StructField("item_description", T.StringType(), True),
        T.StructField("molecule_test_type", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("dosage", T.StringType(), True),
        T.StructField("dosage_form", T.StringType(), True),
        T.StructField("unit_of_measure_per_pack", T.IntegerType(), True),
        T.StructField("line_item_quantity", T.LongType(), True),
        T.StructField("line_item_value", DECIMAL, True),
        T.StructField("pack_price", DECIMAL, True),
        T.StructField("unit_price", DECIMAL, True),
        T.StructField("manufacturing_site", T.StringType(), True),
        T.StructField("first_line_designation", T.StringType(), True),
        T.StructField("weight_kilograms", DECIMAL, True),
        T.StructField("freight_cost_usd", DECIMAL, True),
        T.StructField("line_item_insurance_usd", DECIMAL, True),
        T.StructField("planned_lead_time_days", T.IntegerType(), True),
        T.StructField("actual_lead_time_days", T.IntegerType(), True),
        T.StructField("is_on_time", T.StringType(), True),
        T.StructField("freight_pct_of_value", RATIO, True),
        T.StructField("freight_cost_per_kg", RATIO, True),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Column stored beside the clean ones that holds a line's values that do not parse.
# Readers of the fact table declare CLEAN_SCHEMA and so do not see it.
UNPARSED = "unparsed_values"

# The later feed: record number and timing, then the full raw line.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

# The log of questions put to the SQL assistant.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("session_id", T.LongType(), True),
        T.StructField("asked_at", T.TimestampType(), True),
        T.StructField("question", T.StringType(), True),
        T.StructField("response_text", T.StringType(), True),
    ]
)
