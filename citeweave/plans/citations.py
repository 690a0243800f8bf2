"""Institution-cohort citation jobs and the repository depositor study.

The cohort defaults to the institutions present in the most work lineages
(see ``plans.works.cohort``); pass ``institutions`` to study others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import citations as CT
from citeweave.operators.corpus import select_repository
from citeweave.operators.mentions import value_counts
from citeweave.operators.metadata import repository_subjects, resolve_doi_metadata
from citeweave.plans import coverage, records, works
from citeweave.plans.tables import read_table, table_path
from citeweave.stored import stored_table


CITATION_TABLES = ["text_mentions", "id_crosswalk", "citation_assertions", "scholarly_works", "registry_responses"]
COUNTED_WORK_DETAILS = ["institutions_ror", "lineage", "funders", "primary_topic", "topic_subfield", "topic_field",
                        "topic_domain", "datasets"]


def _filled(spark: SparkSession, folder: str, chosen: Mapping[str, str]) -> DataFrame:
    """The cohort's consolidated citations before the sheet fallback, stored for all reports."""
    def build() -> DataFrame:
        return CT.consolidate_citations(
            coverage.publication_dois(spark, folder), works.deduplicated(spark, folder, *COUNTED_WORK_DETAILS),
            coverage.corpus(spark, folder), resolve_doi_metadata(read_table(spark, folder, "registry_responses")), None, chosen)
    return stored_table(spark, "filled-citations", [table_path(folder, name) for name in CITATION_TABLES], list(chosen.items()), build)


def _consolidate(spark: SparkSession, folder: str, chosen: Mapping[str, str]) -> DataFrame:
    sheet = repository_subjects(read_table(spark, folder, "repository_sheet"))
    return CT.fill_subjects_by_repository(_filled(spark, folder, chosen), sheet).select(*CT.consolidated_columns(list(chosen)))


def consolidate_citations(spark: SparkSession, folder: str,
                          institutions: Mapping[str, str] | None = None) -> DataFrame:
    """The consolidated citation table of the cohort."""
    return _consolidate(spark, folder, works.cohort(spark, folder, institutions))


def fill_cited_metadata(spark: SparkSession, folder: str,
                        institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Consolidated citations filled from registry metadata, before the sheet fallback."""
    return _filled(spark, folder, works.cohort(spark, folder, institutions))


def fill_subjects_by_repository(spark: SparkSession, folder: str,
                                institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Subjects of each cohort citation before and after the fallback to its repository's curated subjects."""
    cited = fill_cited_metadata(spark, folder, institutions).withColumn("subjects_before", F.col("cited_subjects"))
    sheet = repository_subjects(read_table(spark, folder, "repository_sheet"))
    return CT.fill_subjects_by_repository(cited, sheet).select(
        "target", "citing_doi", "cited_repository", "subjects_before", "cited_subjects")


def deduplicated_citations(spark: SparkSession, folder: str,
                           institutions: Mapping[str, str] | None = None) -> tuple[DataFrame, list[str]]:
    """The table that all institution reports read, stored until an input changes, and the cohort's labels."""
    chosen = works.cohort(spark, folder, institutions)
    inputs = [table_path(folder, name) for name in [*CITATION_TABLES, "repository_sheet"]]
    table = stored_table(spark, "unique-citations", inputs, list(chosen.items()),
                         lambda: CT.dedup_citations(_consolidate(spark, folder, chosen)))
    return table, list(chosen)


def dedup_citations(spark: SparkSession, folder: str,
                    institutions: Mapping[str, str] | None = None) -> DataFrame:
    """One consolidated citation per (accession, citing DOI)."""
    return deduplicated_citations(spark, folder, institutions)[0]


def institution_citation_summary(spark: SparkSession, folder: str,
                                 institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Citations, citing publications and cited datasets per institution."""
    table, labels = deduplicated_citations(spark, folder, institutions)
    return CT.institution_citation_summary(table, labels)


def citations_per_year(spark: SparkSession, folder: str,
                       institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Deduplicated citations per institution and citing year."""
    table, labels = deduplicated_citations(spark, folder, institutions)
    return CT.citations_per_year(table, labels)


def subject_counts(spark: SparkSession, folder: str,
                   institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Frequency of cited subjects over deduplicated citations."""
    return CT.subject_counts(deduplicated_citations(spark, folder, institutions)[0])


def top_repositories(spark: SparkSession, folder: str,
                     institutions: Mapping[str, str] | None = None, k: int = 11) -> DataFrame:
    """Top cited repositories of the first cohort institution, the rest as other."""
    table, labels = deduplicated_citations(spark, folder, institutions)
    return CT.top_repositories(table, labels[0], k)


def institution_domain_counts(spark: SparkSession, folder: str,
                              institutions: Mapping[str, str] | None = None) -> DataFrame:
    """Deduplicated citations of each cohort institution by the citing work's topic domain."""
    table, labels = deduplicated_citations(spark, folder, institutions)
    return CT.institution_domain_counts(table, labels)


# -- one repository's depositors and citing fields -----------------------------

CITING_TOPIC = ["primary_topic", "topic_subfield", "topic_field", "topic_domain"]


def _citing_works(spark: SparkSession, folder: str, repository: str, *details: str) -> DataFrame:
    """One repository's assertions with the citing work's plain columns and the ``details`` asked for."""
    return CT.corpus_citing_works(coverage.corpus(spark, folder), works.deduplicated(spark, folder, *details), repository)


def _with_contacts(spark: SparkSession, folder: str, repository: str, cited: DataFrame) -> DataFrame:
    counted = select_repository(coverage.corpus(spark, folder), "repository", repository).select(F.upper("dataset").alias("target_upper"))
    return CT.attach_contacts(cited, records.contacts(spark, folder), counted)


def corpus_citing_works(spark: SparkSession, folder: str,
                        repository: str = coverage.DEFAULT_REPOSITORY) -> DataFrame:
    """One repository's assertions with the citing work's attributes."""
    return _citing_works(spark, folder, repository, *CITING_TOPIC).select(
        "id", "target_upper", "citing_openalex_id", "citing_is_oa", "citing_openalex_type",
        "citing_primary_topic", "citing_topic_field", "publication_year")


def citing_domain_counts(spark: SparkSession, folder: str,
                         repository: str = coverage.DEFAULT_REPOSITORY) -> DataFrame:
    """One repository's corpus citations by the citing work's topic domain, largest first.

    Citations whose citing work is unknown or has no topic are left out.
    """
    return value_counts(_citing_works(spark, folder, repository, "topic_domain"), "citing_topic_domain")


def corpus_depositor_contacts(spark: SparkSession, folder: str,
                              repository: str = coverage.DEFAULT_REPOSITORY) -> DataFrame:
    """One repository's assertions with depositor contacts by accession."""
    cited = _citing_works(spark, folder, repository).select("id", "target_upper")
    return _with_contacts(spark, folder, repository, cited).select(
        "id", "target_upper", "contact_institute", "contact_city", "contact_country")


def repository_affiliations(spark: SparkSession, folder: str,
                            repository: str = coverage.DEFAULT_REPOSITORY) -> DataFrame:
    """Citation rows of one repository with citing works and depositor contacts."""
    cited = _citing_works(spark, folder, repository, "institutions_ror", "funders", "datasets", *CITING_TOPIC)
    return _with_contacts(spark, folder, repository, cited).select(
        "id", "publication", "dataset", "target_upper", "repository", "publishedDate",
        "corpus_has_affils", "cited_funders", "cited_subjects", *CT.CITING_WORK_COLUMNS.values(), "publication_year",
        "contact_institute", "contact_department", "contact_laboratory",
        "contact_city", "contact_state", "contact_country")


def top_field_shares(spark: SparkSession, folder: str,
                     repository: str = coverage.DEFAULT_REPOSITORY, k: int = 21) -> DataFrame:
    """Top citing fields of one repository's citations, with shares and labels."""
    return CT.top_field_shares(_citing_works(spark, folder, repository, "topic_field"), k)


# -- all institutions ----------------------------------------------------------

def cited_doi_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset DOIs cited by the harvested works, to be looked up in the DOI registries."""
    return CT.cited_doi_worklist(coverage.publication_dois(spark, folder), works.deduplicated(spark, folder))


def citations_outside_cohort_years(spark: SparkSession, folder: str, years: tuple[int, int] = (2013, 2024)) -> DataFrame:
    """Per institution, the citations by works published outside a range of years."""
    return CT.citations_outside_years(coverage.matches(spark, folder), works.deduplicated(spark, folder, "lineage"), *years)


def institution_citation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Data citations per institution in relation to its number of works."""
    return CT.institution_citation_rates(coverage.publication_dois(spark, folder), works.deduplicated(spark, folder, "lineage"))


def citations_export(spark: SparkSession, folder: str, institutions: Sequence[str] = ()) -> DataFrame:
    """The consolidated citation table for other tools; the command-line job writes it as CSV."""
    found = works.deduplicated(spark, folder, *(["lineage"] if institutions else []))
    return CT.citations_export(
        coverage.publication_dois(spark, folder), found, coverage.corpus(spark, folder),
        resolve_doi_metadata(read_table(spark, folder, "registry_responses")),
        repository_subjects(read_table(spark, folder, "repository_sheet")), institutions)
