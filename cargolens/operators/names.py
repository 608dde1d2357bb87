"""Names that differ only in case, accents, spaces or punctuation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def letters_and_digits(names: pd.Series) -> pd.Series:
    """Names in lower case, with accents and other marks split off, as their letters and decimal digits alone.

    Spark has no function that splits characters; this one is for distinct names.
    """

    def key(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFKD", name.lower()) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")

    return names.map(key, na_action="ignore")


def spelling_groups(clean: DataFrame, fields: list[str]) -> DataFrame:
    """For every distinct name in ``fields`` its lines, the commonest name of the same letters and digits, and how many such names there are.

    NULL and '' are left out. Of equally common names the first by code
    point counts. A name without letters and digits stands alone. Lines are
    counted by name first, so keys are made and compared for distinct names
    only.
    """
    together = clean.groupBy(*fields).agg(F.count(F.lit(1)).alias("n"))
    apart = together.select("n", F.inline(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in fields))))
    counted = apart.where("name <> ''").groupBy("field", "name").agg(F.sum("n").alias("lines"))
    key = letters_and_digits("name")
    keyed = counted.withColumn("_key", F.when(key == "", F.concat(F.lit(" "), "name")).otherwise(key))
    # As many rows as a name has spellings.
    same = Window.partitionBy("field", "_key")
    ranked = same.orderBy(F.desc("lines"), "name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keyed.select("field", "name", "lines", F.first("name").over(ranked).alias("common_name"), F.count(F.lit(1)).over(same).alias("spellings"))
