"""Metadata completeness and field-type profile jobs over the corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import profiling as PR
from citeweave.plans.tables import read_table


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus field: assertions with it present but empty, and the share."""
    return PR.completeness_of_columns(read_table(spark, folder, "citation_assertions"))


def field_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """JSON type or 'missing' of every key (and nested key) of every assertion."""
    return PR.field_type_profile(PR.record_variants(read_table(spark, folder, "citation_assertions")))
