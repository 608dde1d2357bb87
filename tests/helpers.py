"""Building small raw tables for tests."""

from __future__ import annotations

from cargolens.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_frame(spark, rows: list[dict]):
    """A raw-table DataFrame from dicts; columns not given are NULL."""
    data = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def as_dicts(df, order_by=None) -> list[dict]:
    rows = df.orderBy(*order_by).collect() if order_by else df.collect()
    return [r.asDict() for r in rows]
