"""Reads of the corpus tables and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import run_folder


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus_table(spark, base_dir, "documents")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a fresh folder under the shared checkpoint folder.

    Later stages read the files, so a lost executor costs only its own tasks
    and nothing before the table runs again."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(df: DataFrame):
    """The text column with null counted as empty."""
    return F.coalesce(df["text"], F.lit(""))
