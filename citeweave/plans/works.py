"""Work-record jobs over the landed tables: flattening, dedup, cohorts, counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import works as W
from citeweave.operators.mentions import value_counts
from citeweave.plans import coverage
from citeweave.plans.tables import read_table, read_table_in_order, table_path
from citeweave.stored import stored_table

# The cohort of the institution reports, when not given: the two institutions
# present in the most work lineages.
DEFAULT_COHORT_SIZE = 2


def raw_works(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scholarly_works")


def deduplicated(spark: SparkSession, folder: str, *details: str) -> DataFrame:
    """Deduplicated works with their plain columns and the ``details`` asked for, such as ``lineage`` or ``funders``."""
    return W.deduplicated_works(read_table_in_order(spark, folder, "scholarly_works"), details)


def cohort(spark: SparkSession, folder: str,
           institutions: Mapping[str, str] | None = None) -> dict[str, str]:
    """Labels mapped to institution URLs; derived from the works when not given, and stored until they change."""
    if institutions:
        return dict(institutions)

    def build() -> DataFrame:
        found = W.leading_institutions(W.work_institutions(raw_works(spark, folder)), DEFAULT_COHORT_SIZE)
        return spark.createDataFrame([(k, *item) for k, item in enumerate(found.items())], "place int, label string, url string")

    stored = stored_table(spark, "cohort", [table_path(folder, "scholarly_works")], DEFAULT_COHORT_SIZE, build)
    return {row.label: row.url for row in stored.orderBy("place").collect()}


def ror_map(spark: SparkSession, folder: str) -> DataFrame:
    return W.institution_ror_map(read_table_in_order(spark, folder, "institutions"))


# -- jobs ----------------------------------------------------------------------

def flatten_works(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per work record."""
    return W.flatten_works(raw_works(spark, folder))


def work_institution_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Institution, ROR and lineage sets per work record."""
    return W.work_institutions(raw_works(spark, folder))


def work_funder_set(spark: SparkSession, folder: str) -> DataFrame:
    """Funder name set per work record."""
    return W.work_funders(raw_works(spark, folder))


def work_primary_topic(spark: SparkSession, folder: str) -> DataFrame:
    """First-listed topic names per work record."""
    return W.work_primary_topic(raw_works(spark, folder))


def dedup_works(spark: SparkSession, folder: str) -> DataFrame:
    """One record per work id, then per DOI."""
    return deduplicated(spark, folder).select(
        "openalex_id", "doi", "file_name", "publication_date", "type", "cited_by_count")


def institution_ror_map(spark: SparkSession, folder: str) -> DataFrame:
    """Short institution id to short ROR id."""
    return ror_map(spark, folder)


def works_lineage_ror(spark: SparkSession, folder: str) -> DataFrame:
    """ROR id of each lineage institution of each work record, in order."""
    sets = W.work_institutions(raw_works(spark, folder))
    return W.map_lineage_to_ror(sets, ror_map(spark, folder))


def works_cohort_extract(spark: SparkSession, folder: str,
                         institutions: list[str] | None = None,
                         years: tuple[int, int] = (2013, 2024)) -> DataFrame:
    """Harvested records of one institution group over a year range, by id, doi and date.

    The command-line job writes every harvested field of the same rows.
    """
    urls = institutions or list(cohort(spark, folder).values())
    return W.filter_snapshot(raw_works(spark, folder), urls, years).select("id", "doi", "publication_date")


def entities_by_dois(spark: SparkSession, folder: str) -> DataFrame:
    """Work records whose clean DOI is a corpus publication DOI."""
    from citeweave.operators.corpus import corpus_publication_dois
    wanted = corpus_publication_dois(coverage.corpus(spark, folder))
    rows, _found = W.entities_by_dois(raw_works(spark, folder), wanted)
    return rows.select("id", "doi_clean")


def works_per_year(spark: SparkSession, folder: str,
                   institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Deduplicated works per institution and publication year."""
    return W.works_per_year(deduplicated(spark, folder, "lineage"), cohort(spark, folder, institutions))


def work_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Work types among deduplicated works, largest first."""
    return value_counts(deduplicated(spark, folder), "type")


def topic_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-topic (domain, field) frequencies of the records of deduplicated works; a repeated record counts again."""
    topics = W.work_primary_topic(raw_works(spark, folder)).filter(
        F.col("topic_domain").isNotNull() & F.col("topic_field").isNotNull())
    works = deduplicated(spark, folder).select("openalex_id", "file_name").join(topics, ["openalex_id", "file_name"])
    return works.groupBy("topic_domain", "topic_field").agg(F.count(F.lit(1)).alias("n"))


def work_affiliation_flags(spark: SparkSession, folder: str,
                           institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Per deduplicated work, whether its lineage holds the institution.

    With one institution (the default: the most frequent one) the flag is
    ``affil_flag``; with several, one ``affil_<label>`` column each.
    """
    chosen = cohort(spark, folder, institutions)
    if institutions is None:
        chosen = dict(list(chosen.items())[:1])
    flagged = W.flag_affiliations(deduplicated(spark, folder, "lineage"), chosen)
    flags = [W.affiliation_flag(lb) for lb in chosen]
    if len(flags) == 1:
        return flagged.select("openalex_id", F.col(flags[0]).alias("affil_flag"))
    return flagged.select("openalex_id", *flags)


def works_by_ids(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    """All harvested records of the listed works; by default, of the works that the corpus names as publications."""
    if ids is None:
        published = coverage.corpus(spark, folder).select(F.col("publication").alias("doi"))
        ids = deduplicated(spark, folder).join(published, on="doi", how="left_semi")
    return W.entities_by_ids(raw_works(spark, folder), ids)[0].select("id", "doi", "file_name")


def institutions_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The institutions snapshot as stored; the command-line job writes it in table order."""
    return read_table(spark, folder, "institutions")


def institution_group_extract(spark: SparkSession, folder: str, urls: Sequence[str] | None = None,
                              fields: Sequence[str] = W.INSTITUTION_FIELDS) -> DataFrame:
    """Chosen fields of institutions with all their sub-units, to set up a cohort."""
    return W.institution_groups(read_table(spark, folder, "institutions"), urls, fields)
