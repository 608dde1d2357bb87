"""From raw documents to packed training windows: clean, keep known languages, deduplicate, mix, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.llm import language_cnn, line_cleaning, packing, simhash, source_mix
from cargolens.llm.tables import documents
from cargolens.session import run_dir

#: Each stage takes (spark, documents kept so far, folder of tables); all but the last return documents.
STAGES = [
    ("quality", line_cleaning.keep_prose),
    ("language", language_cnn.keep_known_languages),
    ("near_duplicates", simhash.keep_first_copies),
    ("mix", source_mix.take_mix),
    ("pack", packing.pack_stage),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; each stage's result is stored before the next one starts."""
    docs, folder = documents(spark, source_dir), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
