"""Corpus ingest and mention coverage over the landed tables.

Each function takes a session and the folder holding the input tables and
returns a lazy ``DataFrame``; nothing is collected.  The question answered
end to end is: what share of each repository's text-mined mentions does the
curated citation corpus already hold?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import corpus as C
from citeweave.operators import mentions as M
from citeweave.plans.tables import read_table
from citeweave.session import materialize

DEFAULT_REPOSITORY = "Gene Expression Omnibus"


# -- building blocks shared by the jobs below ---------------------------------

def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return C.flatten_corpus(read_table(spark, folder, "citation_assertions"))


def deduplicated_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return M.dedup_mentions(M.mention_rows(read_table(spark, folder, "text_mentions")))


def crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return M.clean_crosswalk(read_table(spark, folder, "id_crosswalk"))


def publication_dois(spark: SparkSession, folder: str) -> DataFrame:
    return M.attach_publication_doi(deduplicated_mentions(spark, folder), crosswalk(spark, folder))


def matches(spark: SparkSession, folder: str) -> DataFrame:
    return M.match_corpus(publication_dois(spark, folder), corpus(spark, folder))


# -- jobs ----------------------------------------------------------------------

def corpus_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The typed corpus table; fails when an assertion id repeats."""
    return C.checked_corpus(read_table(spark, folder, "citation_assertions"))


def normalize_dois(spark: SparkSession, folder: str) -> DataFrame:
    """Every crosswalk row with the canonical form of its DOI."""
    return M.normalize_dois(read_table(spark, folder, "id_crosswalk").select("PMID", "PMCID", "DOI"))


def classify_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus dataset value labelled DOI (cleaned) or accession (verbatim)."""
    raw = read_table(spark, folder, "citation_assertions").select("id", "dataset")
    return C.classify_identifiers(raw, "dataset")


def corpus_doi_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (publication DOI, dataset DOI) pairs of the corpus."""
    return C.corpus_doi_pairs(read_table(spark, folder, "citation_assertions"))


def mention_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One mention row per (PMCID, accession_number)."""
    return deduplicated_mentions(spark, folder)


def mention_repository_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mention pairs filed under more than one repository, with the repositories."""
    return M.repository_conflicts(M.mention_rows(read_table(spark, folder, "text_mentions")))


def clean_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned article id crosswalk."""
    return crosswalk(spark, folder)


def mention_publication_dois(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated mentions with the citing article's PMID and DOI."""
    return publication_dois(spark, folder)


def mention_corpus_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions linked to every matching corpus assertion."""
    return matches(spark, folder).select(
        "accession_number", "PMCID", "repository_europepmc", "DOI", "target_upper",
        "corpus_id", "corpus_repository", "corpus_has_affils")


def mention_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per mention repository: rows, rows the corpus holds, share, corpus names."""
    mpd = publication_dois(spark, folder)
    return M.repository_coverage(mpd, corpus(spark, folder))


def mentions_outside_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions whose citing publication the corpus does not hold."""
    return M.mentions_outside_corpus(publication_dois(spark, folder), corpus(spark, folder))


def corpus_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Assertions that no text-mined mention matched."""
    return M.corpus_unmatched(corpus(spark, folder), matches(spark, folder)).select(
        "id", "publication", "dataset", "repository", "dataset_is_doi")


def doi_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus publication DOIs found in the crosswalk, and the share."""
    return M.doi_overlap(corpus(spark, folder), crosswalk(spark, folder))


def corpus_accession_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Assertions per repository title among accession (non-DOI) datasets."""
    return C.corpus_accession_repositories(corpus(spark, folder))


def accession_prefix_counts(spark: SparkSession, folder: str,
                            repository: str = DEFAULT_REPOSITORY) -> DataFrame:
    """One repository's accession citations by three-character prefix."""
    return C.accession_prefix_counts(corpus(spark, folder), repository)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assertion ids that occur more than once."""
    from citeweave.operators.dedup import duplicate_keys as dups
    return dups(read_table(spark, folder, "citation_assertions").select("id"), ["id"])


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and non-null counts per column of the mentions with DOIs."""
    return M.null_profile(publication_dois(spark, folder),
                          ["accession_number", "PMCID", "EXTID", "SOURCE",
                           "repository_europepmc", "PMID", "DOI"])


def mention_repository_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated mentions per repository, largest first."""
    return M.value_counts(deduplicated_mentions(spark, folder), "repository_europepmc")


def accession_multiplicity(spark: SparkSession, folder: str,
                           repository: str = DEFAULT_REPOSITORY) -> DataFrame:
    """Citations per upper-cased accession of one repository."""
    return C.accession_multiplicity(corpus(spark, folder), repository)


def identifier_worklist(spark: SparkSession, folder: str,
                        repository: str = DEFAULT_REPOSITORY) -> DataFrame:
    """Distinct upper-cased accessions one repository's citations name."""
    return C.identifier_worklist(corpus(spark, folder), repository)


def flagged_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows with a found-in-corpus flag, the input of the audit sample."""
    return matches(spark, folder).withColumn("found_in_corpus", F.col("corpus_id").isNotNull())


def sample_rows(spark: SparkSession, folder: str, repository: str = DEFAULT_REPOSITORY,
                n: int = 500, seed: int = 12) -> DataFrame:
    """A reproducible sample of one repository's distinct cited accessions."""
    from citeweave.operators.sampling import sample_accessions
    return sample_accessions(corpus(spark, folder), repository, n, seed)


def audit_sample(spark: SparkSession, folder: str, n: int = 50, seed: int = 113) -> DataFrame:
    """Cluster samples of citing DOIs per pool and repository for manual review.

    The three pools all read the typed corpus and the mention-to-corpus
    matches, so both are written once as tables in the checkpoint folder
    rather than recomputed once per pool.
    """
    from citeweave.operators.sampling import audit_sample as draw
    corp = materialize(corpus(spark, folder), "audit-corpus")
    found = materialize(M.match_corpus(publication_dois(spark, folder), corp), "audit-matches")
    return draw(found, corp, M.corpus_unmatched(corp, found), n, seed)


def corpus_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Assertions per source, split by DOI and accession datasets."""
    return C.source_counts(corpus(spark, folder))


def repository_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cited datasets and citing publications per corpus repository."""
    return C.repository_distinct_counts(corpus(spark, folder))


def citing_doi_worklist(spark: SparkSession, folder: str, repository: str = DEFAULT_REPOSITORY) -> DataFrame:
    """DOIs of the publications that cite one repository's data, whose work records are to be harvested."""
    return C.citing_doi_worklist(corpus(spark, folder), repository)


def accession_kind_citations(spark: SparkSession, folder: str, repository: str = DEFAULT_REPOSITORY, prefix: str = "GSE") -> DataFrame:
    """One repository's citations of one kind of record, told by the accession's prefix."""
    return C.accession_kind_citations(corpus(spark, folder), repository, prefix)


def repository_co_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories whose datasets are mentioned by the same articles."""
    return M.repository_co_citations(mention_ingest(spark, folder))
