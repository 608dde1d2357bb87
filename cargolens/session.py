"""Where jobs keep intermediate and output tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
Without that setting they use a folder in the warehouse, which the
executors share as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged and written tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/cargolens/{job}/{uuid.uuid4().hex}"


# The JVM only interprets a method longer than this many bytes of code. A
# step that makes rows of more columns than this gets methods of its own; raw
# lines have fewer, lines being parsed have more.
COMPILED_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000", "spark.sql.codegen.maxFields": "40"}


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Jobs run meanwhile use no generated method that is too long for the JVM to compile.

    Spark writes one method for all columns of a row. For rows as wide as
    the shipment lines it would be interpreted, which takes several times as
    long; beyond the limit Spark uses shorter methods instead. These copy
    the row at every step, so parsing is kept apart from the steps before
    it, which still share one method.
    """
    before = {setting: spark.conf.get(setting) for setting in COMPILED_METHODS}
    for setting, value in COMPILED_METHODS.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
