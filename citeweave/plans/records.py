"""Depositor records, affiliation matching and registry metadata jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import metadata as MD
from citeweave.operators import records as R
from citeweave.operators.mentions import value_counts
from citeweave.plans import coverage
from citeweave.plans.tables import read_table


def ingested(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return R.parse_record_lines(read_table(spark, folder, "record_lines"))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder)[0]


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    return R.record_contacts(records(spark, folder))


# -- jobs ----------------------------------------------------------------------

def record_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Records that parse as JSON objects (rejects are available from ``ingested``)."""
    return records(spark, folder)


def record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not parse, with file name and line number."""
    return ingested(spark, folder)[1]


def record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered key/value pairs of each record."""
    return R.record_fields(records(spark, folder))


def record_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Depositor contact columns per record."""
    return contacts(spark, folder)


def contact_institute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accession records per depositor contact institute, largest first.

    Records without an institute count as one null group, so the counts add
    up to the number of records and show how many depositors are unknown.
    """
    return value_counts(contacts(spark, folder), "contact_institute", dropna=False)


def record_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each key in each record."""
    return R.record_field_counts(R.record_fields(records(spark, folder)))


def record_field_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, share present and maximum occurrences per key."""
    recs = records(spark, folder)
    return R.record_field_stats(R.record_field_counts(R.record_fields(recs)), recs)


def pending_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentioned geo accessions with no downloaded record yet."""
    return R.pending_accessions(coverage.deduplicated_mentions(spark, folder), records(spark, folder))


def record_batches_union(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records across re-downloaded batches."""
    return R.record_batches_union(records(spark, folder))


def distinct_affiliations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct depositor affiliations with an institute."""
    return R.distinct_affiliations(contacts(spark, folder))


def affiliation_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation match text per distinct affiliation."""
    return R.affiliation_queries(R.distinct_affiliations(contacts(spark, folder)))


def first_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """First stored organisation candidate per match text."""
    return R.first_candidate(read_table(spark, folder, "org_candidates"))


def affiliation_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Depositor affiliations with their first organisation candidate."""
    joined = R.reconcile_affiliations(affiliation_queries(spark, folder), first_candidate(spark, folder))
    return joined.select("contact_institute", "q", "first_result_ror_id", "first_result_name",
                         "first_result_chosen", "first_result_score")


def datacite_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata from the first registry's stored answers."""
    return MD.datacite_metadata(read_table(spark, folder, "registry_responses"))


def crossref_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata from the second registry's stored answers."""
    return MD.crossref_metadata(read_table(spark, folder, "registry_responses"))


def doi_metadata_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata row per dataset DOI, falling back on a 404."""
    return MD.resolve_doi_metadata(read_table(spark, folder, "registry_responses"))


def repository_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects per repository abbreviation; fails on a repeated abbreviation."""
    return MD.repository_subjects(read_table(spark, folder, "repository_sheet"))


def qualified_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Depositor contact fields of each record under their full keys."""
    return R.qualified_contacts(records(spark, folder))
