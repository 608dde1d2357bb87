"""Deduplicate and standardize raw shipment lines into the clean fact table.

The build is one lazy plan that shuffles the hashes of the deduplication
keys and the lines that may have a duplicate. Everything after the
deduplication is a per-row projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions import derive, parse, text
from cargolens.operators.filters import with_listed_flag
from cargolens.schema import (
    BLANK_TO_NULL_COLUMNS,
    CHECKED_COLUMNS,
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    DEDUPE_KEYS,
    MEASURE_COLUMNS,
    MEASURED_COLUMNS,
    MONEY_COLUMNS,
    RAW_COLUMNS,
    TITLE_CASE_COLUMNS,
    UNPARSED,
)


def row_fingerprint(columns: list[str]) -> Column:
    """MD5 of a length-prefixed text encoding of the whole row, NULLs included.

    It breaks ties between rows that share a key and an id, so the same
    row is kept on every run and every partitioning, while the sort and
    the shuffle carry one short string instead of every column. Each value
    is written as its length, ':' and the text, a NULL as '-', so two
    different rows never encode alike.
    """
    fields = [
        F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
        for c in columns
    ]
    return F.md5(F.concat_ws("|", *fields))


def dedupe_keep_first(
    raw: DataFrame, keys: list[str] = DEDUPE_KEYS, id_col: str = "id", tie_breaks: list[str] | None = None
) -> DataFrame:
    """Keep one row per key: the lowest id, NULL last, comparing the raw text exactly.

    Case and spaces count, so 'SO-1' and 'SO-1 ' are different keys, and
    NULL keys are equal to each other. Spark plans the rank filter as a
    per-partition group limit before the shuffle, so a key holding a large
    share of the rows is cut to one row per input partition before it
    moves. Only the columns a consumer reads travel through the shuffle.

    Rows of one key and id are told apart by their values, those of the
    measured columns first. A consumer of measured columns alone passes
    them as the only ``tie_breaks``: it gets the same values and need not
    read the rest. One that needs the ids alone passes none.
    """
    if tie_breaks is None:
        measured = [c for c in MEASURED_COLUMNS if c in raw.columns]
        tie_breaks = [*measured, *(c for c in raw.columns if c not in (id_col, *keys, *measured))]
    order = [F.col(id_col).asc_nulls_last(), *(F.col(c).asc_nulls_first() for c in tie_breaks)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return raw.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first_lines(raw: DataFrame, keys: list[str] = DEDUPE_KEYS) -> DataFrame:
    """``dedupe_keep_first`` for whole lines: only those that may have a duplicate are sorted and shuffled.

    The hashes of the keys are counted first. A line whose hash comes once
    has no duplicate and stays where it was read; the others are compared
    by their text. ``raw`` is read three times, so it should be a stored
    table rather than a costly plan.
    """
    key_hash = F.xxhash64(*keys)
    repeated = raw.groupBy(key_hash.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")
    marked = with_listed_flag(raw, key_hash, repeated, "_shared")
    alone = marked.where(~F.col("_shared")).drop("_shared")
    return alone.unionByName(dedupe_keep_first(marked.where("_shared").drop("_shared"), keys))


def _date_text(name: str) -> str:
    return f"_date_text_{name}"


def with_date_text(raw: DataFrame) -> DataFrame:
    """``raw`` plus each date column's text rewritten to a canonical layout, computed once."""
    return raw.select("*", *[parse.canonical_date_text(name).alias(_date_text(name)) for name in DATE_COLUMNS])


def typed_columns() -> list[Column]:
    """The 33 raw columns standardized and parsed, in fact-table order.

    Dates are read from the canonical text columns that ``with_date_text``
    adds.
    """
    typed: dict[str, Column] = {"id": F.col("id")}
    for name in BLANK_TO_NULL_COLUMNS:
        typed[name] = text.blank_to_null(name)
    for name in TITLE_CASE_COLUMNS:
        typed[name] = text.title_case(name)
    typed["vendor_inco_term"] = text.upper_code("vendor_inco_term")
    for name in DATE_COLUMNS:
        typed[name] = parse.parse_canonical_date(_date_text(name))
    typed["unit_of_measure_per_pack"] = parse.parse_int("unit_of_measure_per_pack")
    typed["line_item_quantity"] = parse.positive_integer("line_item_quantity")
    for name in MONEY_COLUMNS:
        typed[name] = parse.parse_decimal(name)
    typed["unit_price"] = parse.nonzero_decimal("unit_price")
    for name in MEASURE_COLUMNS:
        typed[name] = parse.parse_measure(name)
    return [typed[name].alias(name) for name in CLEAN_COLUMNS[:33]]


def derived_columns() -> list[Column]:
    """The five derived columns, computed from the typed columns by name."""
    return [
        derive.lead_time_days("scheduled_delivery_date", "po_sent_to_vendor_date").alias("planned_lead_time_days"),
        derive.lead_time_days("delivered_to_client_date", "po_sent_to_vendor_date").alias("actual_lead_time_days"),
        derive.is_on_time("delivered_to_client_date", "scheduled_delivery_date").alias("is_on_time"),
        derive.freight_pct_of_value("freight_cost_usd", "line_item_value").alias("freight_pct_of_value"),
        derive.freight_cost_per_kg("freight_cost_usd", "weight_kilograms").alias("freight_cost_per_kg"),
    ]


def _raw_text(name: str) -> str:
    return f"_raw_text_{name}"


def _failed_values() -> list[tuple[Column, Column]]:
    """For each column a strict build checks: its name and raw text as a struct, and whether that text does not parse.

    Only where a typed value is NULL is its raw text looked at. Weight and
    freight only count as numbers to check when their untrimmed text is
    digits and dots; other text there is a placeholder.
    """
    must_parse = {c: text.blank_to_null(_raw_text(c)).isNotNull() for c in (*DATE_COLUMNS, "unit_of_measure_per_pack")}
    must_parse |= {c: parse.decimal_fails(_raw_text(c)) for c in MONEY_COLUMNS}
    must_parse |= {c: parse.is_measure_text(_raw_text(c)) for c in MEASURE_COLUMNS}
    return [
        (F.struct(F.lit(c).alias("column_name"), F.col(_raw_text(c)).alias("raw_value")), F.col(c).isNull() & must)
        for c, must in must_parse.items()
    ]


def _typed_rows(raw: DataFrame, extra: list[Column]) -> DataFrame:
    """The typed columns of every row beside the raw text of those that a strict build checks."""
    return with_date_text(raw).select(*extra, *typed_columns(), *[F.col(c).alias(_raw_text(c)) for c in CHECKED_COLUMNS])


def checked_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The clean columns of every row, and in ``UNPARSED`` its values that do not parse.

    Parsing runs in one projection and the derived columns in a second one
    over its output, so every parse is evaluated once per row even where
    a derived column uses its value several times; this keeps the
    generated code small enough to compile. ``keep`` names extra input
    columns, such as feed timing, to carry through in front of the clean
    columns.
    """
    extra = [F.col(k) for k in (keep or [])]
    checks = _failed_values()
    failed = F.array_compact(F.array(*[F.when(bad, value) for value, bad in checks]))
    any_failed = reduce(Column.__or__, [bad for _, bad in checks])
    return _typed_rows(raw, extra).select(
        *extra, *[F.col(c) for c in CLEAN_COLUMNS[:33]], *derived_columns(), F.when(any_failed, failed).alias(UNPARSED)
    )


def clean_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply the per-row cleaning rules without deduplication."""
    return checked_rows(raw, keep).drop(UNPARSED)


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Deduplicate on raw text, then standardize, parse and derive: the 38-column fact table.

    Values that do not parse become NULL; ``cast_failures`` lists them.
    """
    return clean_rows(keep_first_lines(raw))


def measured_shipments(raw: DataFrame) -> DataFrame:
    """The columns of the fact table that KPIs and numeric profiles use, without reading the others."""
    columns = ["id", *DEDUPE_KEYS, *MEASURED_COLUMNS, *CLEAN_COLUMNS[33:]]
    return clean_rows(dedupe_keep_first(raw, tie_breaks=MEASURED_COLUMNS)).select(*columns)


def cast_failures(kept: DataFrame) -> DataFrame:
    """Every non-blank raw value of the kept lines that a strict build cannot parse.

    One row per kept row and failing column with the raw text unchanged.
    An empty result means a strict build would succeed. Each checked column
    is parsed once, and only then are the values unpivoted, so the work is
    one pass with no shuffle.
    """
    values = F.array(*[F.struct(value.alias("value"), bad.alias("bad")) for value, bad in _failed_values()])
    return _typed_rows(kept, []).select("id", F.inline(values)).where("bad").select("id", "value.*")


def key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values that are NULL or appear on more than one row, with their row count.

    NULL keys form one group. An empty result means the key holds.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
    )


# Removed copies of one row are emitted in pieces of at most this many rows.
_EMIT_CHUNK = 100_000


def dedupe_removed_rows(raw: DataFrame, keys: list[str] = DEDUPE_KEYS, id_col: str = "id") -> DataFrame:
    """Audit of deduplication: one row per raw line dropped, with the id kept in its place.

    Raw rows are counted per key, id and row digest, and the kept group of
    each key is the smallest (NULL-last id, digest) among those counts, the
    same row ``dedupe_keep_first`` keeps. Both steps are partial
    aggregations, so a key or a group of copies holding a large share of
    the rows is combined before it is shuffled. Every counted row is then
    reported except one copy of the kept row: exact repeats of the kept row
    appear with removed_id equal to kept_id, and the output count plus the
    clean count equals the raw count. Large groups of copies are emitted in
    bounded pieces rather than as one array.
    """
    others = [c for c in raw.columns if c != id_col]
    key_cols = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    counted = raw.groupBy(*key_cols, F.col(id_col).alias("_id"), row_fingerprint(others).alias("_fp")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    first = F.min(F.struct(F.col("_id").isNull().alias("null_id"), F.col("_id").alias("id"), F.col("_fp").alias("fp")))
    kept = counted.groupBy(*[F.col(f"_key{i}").alias(f"_kept_key{i}") for i in range(len(keys))]).agg(first.alias("_kept"))
    cond = [F.col(f"_key{i}").eqNullSafe(F.col(f"_kept_key{i}")) for i in range(len(keys))]
    is_kept = F.col("_id").eqNullSafe(F.col("_kept.id")) & (F.col("_fp") == F.col("_kept.fp"))
    removed = counted.join(kept, cond, "inner").select(
        "_id", F.col("_kept.id").alias("_kept_id"), (F.col("_n") - F.when(is_kept, 1).otherwise(0)).alias("_m")
    ).where(F.col("_m") > 0)
    chunk = F.lit(_EMIT_CHUNK)
    pieces = removed.select(
        "_id", "_kept_id", "_m", F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk).cast("long"))).alias("_k")
    )
    return pieces.select(
        F.col("_id").alias("removed_id"),
        F.col("_kept_id").alias("kept_id"),
        F.explode(F.array_repeat(F.lit(1), F.least(chunk, F.col("_m") - F.col("_k") * chunk).cast("int"))).alias("_one"),
    ).drop("_one")


def _duckdb_date(c: str) -> str:
    t = f"nullif(trim({c}, ' '), '')"
    four = "left({t}, length({t}) - 2) || (CASE WHEN right({t}, 2)::INTEGER >= 70 THEN '19' ELSE '20' END) || right({t}, 2)"
    four = four.format(t=t)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4,}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN try_strptime({four}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%b-%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN try_strptime({four}, '%d-%b-%Y')::DATE END"
    )


def _duckdb_money(c: str) -> str:
    t = f"nullif(trim({c}, ' '), '')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({t} AS DECIMAL(18,6)) END"
    )


def _duckdb_title(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all(trim({c}, ' '), '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
        "lambda x: upper(x[1]) || lower(x[2:])), '')"
    )


def _duckdb_ratio(num: str, den: str) -> str:
    """num ÷ den to 2 places, half away from zero, from exact integers (both scale 6)."""
    n = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    return f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * 100 + abs({d})) // (2 * abs({d}))) / 100.0 AS DECIMAL(18,2))"


def duckdb_clean_sql(source: str = "shipment_lines", dedupe: bool = True, keep: tuple[str, ...] = ()) -> str:
    """The cleaning rules in DuckDB SQL over ``source``, optionally without deduplication."""
    values = [*MEASURED_COLUMNS, *(c for c in RAW_COLUMNS if c not in ("id", *DEDUPE_KEYS, *MEASURED_COLUMNS))]
    others = ", ".join(f"{c} ASC NULLS FIRST" for c in values)
    typed = {k: k for k in keep}
    typed["id"] = "id"
    for c in BLANK_TO_NULL_COLUMNS:
        typed[c] = f"nullif(trim({c}, ' '), '')"
    for c in TITLE_CASE_COLUMNS:
        typed[c] = _duckdb_title(c)
    typed["vendor_inco_term"] = "nullif(upper(trim(vendor_inco_term, ' ')), '')"
    for c in DATE_COLUMNS:
        typed[c] = _duckdb_date(c)
    pack = "nullif(trim(unit_of_measure_per_pack, ' '), '')"
    typed["unit_of_measure_per_pack"] = f"CASE WHEN regexp_full_match({pack}, '[+-]?[0-9]+') THEN try_cast({pack} AS INTEGER) END"
    qty = "trim(line_item_quantity, ' ')"
    typed["line_item_quantity"] = f"CASE WHEN regexp_full_match({qty}, '[0-9]+') THEN nullif(try_cast({qty} AS BIGINT), 0) END"
    for c in MONEY_COLUMNS:
        typed[c] = _duckdb_money(c)
    typed["unit_price"] = f"nullif({_duckdb_money('unit_price')}, 0)"
    for c in MEASURE_COLUMNS:
        typed[c] = f"CASE WHEN regexp_full_match({c}, '[0-9.]+') THEN try_cast({c} AS DECIMAL(18,6)) END"
    standardized = ",\n    ".join(f"{expr} AS {name}" for name, expr in typed.items())
    if dedupe:
        kept = f"""SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {", ".join(DEDUPE_KEYS)}
      ORDER BY id ASC NULLS LAST, {others}) AS rn
    FROM {source})
  WHERE rn = 1"""
    else:
        kept = f"SELECT * FROM {source}"
    front = "".join(f"{k}, " for k in keep)
    return f"""
WITH kept AS (
  {kept}
),
standardized AS (
  SELECT
    {standardized}
  FROM kept
)
SELECT
  {front}{", ".join(c for c in CLEAN_COLUMNS[:33])},
  CAST(datediff('day', po_sent_to_vendor_date, scheduled_delivery_date) AS INTEGER) AS planned_lead_time_days,
  CAST(datediff('day', po_sent_to_vendor_date, delivered_to_client_date) AS INTEGER) AS actual_lead_time_days,
  if(delivered_to_client_date <= scheduled_delivery_date, 'YES', if(delivered_to_client_date > scheduled_delivery_date, 'NO', NULL)) AS is_on_time,
  {_duckdb_ratio("freight_cost_usd * 100", "nullif(line_item_value, 0)")} AS freight_pct_of_value,
  {_duckdb_ratio("freight_cost_usd", "nullif(weight_kilograms, 0)")} AS freight_cost_per_kg
FROM standardized
"""


# The clean fact table in DuckDB SQL over a ``shipment_lines`` view: the
# same deduplication, cleaning and derived columns written independently
# of Spark, for checking the Spark build.
CLEAN_SHIPMENTS_SQL = duckdb_clean_sql()

# Ids of the kept lines that are NULL or repeated, in DuckDB over a ``clean`` relation.
CLEAN_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS n FROM clean GROUP BY id HAVING id IS NULL OR count(*) > 1"""


def over_clean_shipments(sql: str) -> str:
    """A reference statement over ``clean`` rewritten to derive ``clean`` from ``shipment_lines``."""
    head = sql.lstrip()
    if head[:4].upper() == "WITH":
        return f"WITH clean AS ({CLEAN_SHIPMENTS_SQL}),{head[4:]}"
    return f"WITH clean AS ({CLEAN_SHIPMENTS_SQL}) {head}"


def with_first(name: str, definition: str, sql: str) -> str:
    """Put a CTE named ``name`` in front of ``sql``, which may start with its own WITH."""
    head = sql.lstrip()
    if head[:4].upper() == "WITH":
        return f"WITH {name} AS ({definition}),{head[4:]}"
    return f"WITH {name} AS ({definition}) {head}"


def _duckdb_kept_sql() -> str:
    fields = ", ".join(f"coalesce(length({c})::VARCHAR || ':' || {c}, '-')" for c in RAW_COLUMNS if c != "id")
    return f"""
SELECT *, row_number() OVER (PARTITION BY {", ".join(DEDUPE_KEYS)}
                             ORDER BY id ASC NULLS LAST, md5(concat_ws('|', {fields}))) AS rn,
       first_value(id) OVER (PARTITION BY {", ".join(DEDUPE_KEYS)}
                             ORDER BY id ASC NULLS LAST, md5(concat_ws('|', {fields}))) AS kept_id
FROM shipment_lines"""


# Each raw line dropped by deduplication with the id kept in its place, in
# DuckDB over ``shipment_lines``.
DEDUPE_REMOVED_ROWS_SQL = f"SELECT id AS removed_id, kept_id FROM ({_duckdb_kept_sql()}) WHERE rn > 1"


def _duckdb_cast_failures_sql() -> str:
    checks = []
    for c in DATE_COLUMNS:
        checks.append((c, f"nullif(trim({c}, ' '), '') IS NOT NULL AND ({_duckdb_date(c)}) IS NULL"))
    pack = "nullif(trim(unit_of_measure_per_pack, ' '), '')"
    checks.append(
        ("unit_of_measure_per_pack",
         f"{pack} IS NOT NULL AND (CASE WHEN regexp_full_match({pack}, '[+-]?[0-9]+') THEN try_cast({pack} AS INTEGER) END) IS NULL")
    )
    for c in MONEY_COLUMNS:
        checks.append((c, f"nullif(trim({c}, ' '), '') IS NOT NULL AND ({_duckdb_money(c)}) IS NULL"))
    for c in MEASURE_COLUMNS:
        checks.append((c, f"regexp_full_match({c}, '[0-9.]+') AND try_cast({c} AS DECIMAL(18,6)) IS NULL"))
    branches = "\nUNION ALL ".join(f"SELECT id, '{c}' AS column_name, {c} AS raw_value FROM kept WHERE {cond}" for c, cond in checks)
    return f"WITH kept AS (SELECT * FROM ({_duckdb_kept_sql()}) WHERE rn = 1)\n{branches}"


# Every unparseable non-blank value of the kept lines, in DuckDB over ``shipment_lines``.
CAST_FAILURES_SQL = _duckdb_cast_failures_sql()

# The raw table as loaded: every extract row with its values untouched.
LOAD_RAW_SHIPMENTS_SQL = f"SELECT {", ".join(RAW_COLUMNS)} FROM shipment_lines"
