"""How well the DOIs of each source can be linked."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.identifiers import clean_doi


def doi_quality_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source (a table whose only column holds DOIs): how many values are missing, invalid, clean or to be changed.

    ``num_spellings`` counts the distinct stored values that have a clean
    form, ``num_dois`` the distinct clean forms.
    """
    report = None
    for name, table in sources.items():
        value, clean = F.col(table.columns[0]), F.col("clean")
        missing = value.isNull() | (value == "")
        row = table.withColumn("clean", clean_doi(table.columns[0])).agg(
            F.count(F.lit(1)).alias("num_values"), F.count_if(missing).alias("num_missing"),
            F.count_if(~missing & clean.isNull()).alias("num_invalid"), F.count_if(value == clean).alias("num_unchanged"),
            F.count_if(value != clean).alias("num_changed"),
            F.count_distinct(F.when(clean.isNotNull(), value)).alias("num_spellings"), F.count_distinct(clean).alias("num_dois"))
        row = row.select(F.lit(name).alias("source"), *row.columns)
        report = row if report is None else report.union(row)
    return report


def invalid_dois(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (source, value) of the values that are there but hold no DOI."""
    found = None
    for name, table in sources.items():
        rows = table.select(F.lit(name).alias("source"), F.col(table.columns[0]).alias("value"))
        rows = rows.filter((F.col("value") != "") & clean_doi("value").isNull())
        found = rows if found is None else found.union(rows)
    return found.distinct()
