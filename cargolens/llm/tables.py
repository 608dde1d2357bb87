"""Reading the text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.sources.tables import table_path


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(source_dir, "documents"))


def pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw web pages: page_id, url, html."""
    return spark.read.parquet(table_path(source_dir, "pages"))


def embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embedding vectors: vec_id, embedding, label."""
    return spark.read.parquet(table_path(source_dir, "embeddings"))
