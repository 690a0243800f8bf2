"""Access to the landed input tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = [
    "text_mentions", "id_crosswalk", "citation_assertions", "scholarly_works",
    "institutions", "graph_entities", "graph_relations", "record_lines",
    "registry_responses", "org_candidates", "repository_sheet",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_table_in_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table with its storage order as columns ``__file`` and ``__row``.

    Parquet exposes each row's file and position in that file, so "the row
    that comes first (or last) in the table" is well defined without
    collecting anything or relying on partition order.
    """
    return in_order(spark.read.parquet(table_path(folder, name)))


def in_order(df: DataFrame) -> DataFrame:
    """Add the storage order to a plain Parquet scan."""
    return df.select("*", F.col("_metadata.file_path").alias("__file"),
                     F.col("_metadata.row_index").alias("__row"))
