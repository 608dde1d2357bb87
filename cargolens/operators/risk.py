"""How likely a shipment line is to arrive late, learned from past deliveries.

Only what is known when an order is placed counts: where the goods go, how,
and how much time is planned. The past lines are first counted by these, so
the regression is fitted on a small table of weighted cells however many
lines there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The planned lead time counts in steps of so many days, up to the last step.
LEAD_STEP_DAYS = 30
LEAD_STEPS = 12

#: How strongly rare values are drawn towards the mean.
SHRINKAGE = 0.001


def known_at_order(lines: DataFrame) -> DataFrame:
    """``lines`` with the texts that the estimate rests on; NULL where a value is unknown.

    A route is a country and mode together: it departs from what both say
    apart only as far as enough past lines do.
    """
    step = F.floor(F.col("planned_lead_time_days") / LEAD_STEP_DAYS)
    mode = F.initcap("shipment_mode")
    # The mark keeps an empty name apart from an unknown one.
    return lines.withColumns({
        "_country": F.concat(F.lit("="), "country"), "_mode": F.concat(F.lit("="), mode), "_route": F.concat("country", F.lit("="), mode),
        "_lead": F.greatest(F.lit(-1), F.least(F.lit(LEAD_STEPS), step)).cast("string"),
    })


def late_delivery_risk(clean: DataFrame, cutoff: dt.date) -> DataFrame:
    """Chance of late delivery for every clean line scheduled on or after ``cutoff``, open lines included.

    Learned from the lines both scheduled and delivered before it. A value
    never seen before counts like an unknown one. If all past lines ended
    alike, every line gets their share of late ones, and 0.5 without any.
    """
    day, columns = F.lit(cutoff), ["_country", "_mode", "_route", "_lead"]
    past = clean.where((F.col("scheduled_delivery_date") < day) & (F.col("delivered_to_client_date") < day))
    late = (F.col("is_on_time") == "NO").cast("double").alias("late")
    cells = known_at_order(past).groupBy(*columns, late).agg(F.count(F.lit(1)).cast("double").alias("lines")).cache()
    new = known_at_order(clean.where(F.col("scheduled_delivery_date") >= day)).select("id", "scheduled_delivery_date", "is_on_time", *columns)
    try:
        ends = [r.late for r in cells.select("late").distinct().collect()]
        if len(ends) < 2:
            chance = F.lit(ends[0] if ends else 0.5)
            return new.select("id", "scheduled_delivery_date", "is_on_time", chance.alias("late_probability"))
        numbered, coded = [c + "_number" for c in columns], [c + "_code" for c in columns]
        index = StringIndexer(inputCols=columns, outputCols=numbered, handleInvalid="keep", stringOrderType="alphabetAsc")
        encode = OneHotEncoder(inputCols=numbered, outputCols=coded, handleInvalid="keep")
        assemble = VectorAssembler(inputCols=coded, outputCol="features")
        regression = LogisticRegression(labelCol="late", weightCol="lines", regParam=SHRINKAGE, standardization=False)
        model = Pipeline(stages=[index, encode, assemble, regression]).fit(cells)
    finally:
        cells.unpersist()
    return model.transform(new).select(
        "id", "scheduled_delivery_date", "is_on_time", vector_to_array("probability")[1].alias("late_probability")
    )
