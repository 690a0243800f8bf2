"""Consolidated citations of an institution cohort and the reports built on them.

The consolidated table joins deduplicated mentions (with citing DOIs) to the
cohort's works, to the corpus assertions they match, to registry metadata of
the cited DOI and to the curated repository subjects.  Reports count over the
table deduplicated per (cited accession, citing DOI).

Joins keyed by the cited dataset alone meet the most cited accession on one side;
they deal its rows over several tasks (``operators.skew``).  Every report
aggregates with map-side combining before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.identifiers import clean_doi
from citeweave.operators.corpus import corpus_match_keys, select_repository
from citeweave.operators.dedup import keep_first
from citeweave.operators.mentions import match_corpus
from citeweave.operators.skew import spread_left_join
from citeweave.operators.works import affiliation_flag, flag_affiliations, label_rows
from citeweave.session import materialize

# Work attributes carried onto each citation, with their names there.
CITING_WORK_COLUMNS = {
    "openalex_id": "citing_openalex_id",
    "is_oa": "citing_is_oa",
    "type": "citing_openalex_type",
    "institutions_ror": "citing_institutions_ror",
    "primary_topic": "citing_primary_topic",
    "topic_subfield": "citing_topic_subfield",
    "topic_field": "citing_topic_field",
    "topic_domain": "citing_topic_domain",
    "funders": "citing_openalex_funders",
    "datasets": "citing_openalex_datasets",
}


def consolidated_columns(labels: Sequence[str]) -> list[str]:
    """Output columns of the consolidated table, in order."""
    return [
        "target", "PMCID", "EXTID", "SOURCE", "cited_repository", "cited_is_doi", "citing_doi",
        "cited_subjects", "cited_funders", "cited_title", "citing_openalex_id", "citing_is_oa",
        "citing_openalex_type", "citing_institutions_ror", "citing_primary_topic",
        "citing_topic_subfield", "citing_topic_field", "citing_topic_domain",
        "citing_openalex_funders", "citing_openalex_datasets",
        *[affiliation_flag(lb) for lb in labels],
        "target_upper", "corpus_id", "corpus_has_affils", "doi_api_has_affils", "publication_year",
    ]


def _non_empty(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(F.size(col), F.lit(0)) > 0, col)


def cohort_works(works: DataFrame, institutions: Mapping[str, str]) -> DataFrame:
    """Deduplicated works with a DOI that belong to at least one institution, flagged."""
    flagged = flag_affiliations(works.filter(F.col("doi").isNotNull()), institutions)
    any_flag = F.lit(False)
    for label in institutions:
        any_flag = any_flag | F.col(affiliation_flag(label))
    return flagged.filter(any_flag)


def cite_cohort(mention_dois: DataFrame, works: DataFrame, corpus: DataFrame,
                institutions: Mapping[str, str]) -> DataFrame:
    """Mentions citing cohort works, matched to corpus assertions, renamed.

    Inner join to the cohort's works on DOI, then a left join to the corpus on
    (DOI, upper-cased accession).
    """
    labels = list(institutions)
    cohort = cohort_works(works, institutions).select(
        F.col("doi").alias("DOI"), "publication_date",
        *CITING_WORK_COLUMNS.keys(), *[affiliation_flag(lb) for lb in labels])
    mentions = mention_dois.filter(F.col("DOI").isNotNull())
    joined = mentions.join(cohort, on="DOI", how="inner") \
        .withColumn("target_upper", F.upper("accession_number"))
    keys = corpus_match_keys(corpus).select("DOI", "target_upper", "corpus_id", "corpus_has_affils",
                                            "cited_funders", "cited_subjects")
    matched = joined.join(keys, on=["DOI", "target_upper"], how="left")
    renamed = matched.select(
        F.col("accession_number").alias("target"), "PMCID", "EXTID", "SOURCE",
        F.col("repository_europepmc").alias("cited_repository"),
        F.col("DOI").alias("citing_doi"),
        *[F.col(k).alias(v) for k, v in CITING_WORK_COLUMNS.items()],
        *[affiliation_flag(lb) for lb in labels],
        "target_upper", "corpus_id", "corpus_has_affils", "cited_funders", "cited_subjects",
        F.year("publication_date").alias("publication_year"))
    return renamed.withColumn("cited_is_doi", clean_doi("target").isNotNull())


def fill_cited_metadata(citations: DataFrame, doi_metadata: DataFrame) -> DataFrame:
    """Fill cited title, affiliation flag, repository, subjects and funders by raw target.

    One left join to the metadata (one row per DOI).  The pseudo-repository
    'doi' is replaced by the publisher (else null); subjects and funders from
    the corpus are kept when non-empty, else taken from the metadata.  An
    empty title counts as missing.  ``citations`` is read twice, first to find
    the datasets with the most citations, so it should be a stored table.
    """
    meta = keep_first(doi_metadata, ["doi"]).select(
        F.col("doi").alias("target"),
        F.col("title").alias("__title"), F.col("has_affiliation_data").alias("__has_affils"),
        F.col("repository").alias("__repository"), F.col("subjects").alias("__subjects"),
        F.col("funders").alias("__funders"))
    joined = spread_left_join(citations, meta, "target")
    return joined.withColumns({
        "cited_title": F.nullif(F.col("__title"), F.lit("")),
        "doi_api_has_affils": F.col("__has_affils"),
        "cited_repository": F.when(F.col("cited_repository") == "doi", F.col("__repository")).otherwise(F.col("cited_repository")),
        "cited_subjects": F.coalesce(_non_empty("cited_subjects"), F.col("__subjects")),
        "cited_funders": F.coalesce(_non_empty("cited_funders"), F.col("__funders")),
    }).drop("__title", "__has_affils", "__repository", "__subjects", "__funders")


def fill_subjects_by_repository(citations: DataFrame, repository_subjects: DataFrame) -> DataFrame:
    """Last subject fallback: the curated subjects of the cited repository."""
    sheet = repository_subjects.select(F.col("abbreviation").alias("cited_repository"),
                                       F.col("subjects").alias("__sheet_subjects"))
    joined = citations.join(sheet, on="cited_repository", how="left")
    return joined.withColumn("cited_subjects", F.coalesce(_non_empty("cited_subjects"), F.col("__sheet_subjects"))) \
        .drop("__sheet_subjects")


def consolidate_citations(mention_dois: DataFrame, works: DataFrame, corpus: DataFrame,
                          doi_metadata: DataFrame, repository_subjects: DataFrame | None,
                          institutions: Mapping[str, str]) -> DataFrame:
    """The consolidated citation table of an institution cohort.

    ``works`` are deduplicated, enriched work rows; ``repository_subjects``
    may be None to stop before the repository-subject fallback.
    """
    cited = fill_cited_metadata(materialize(cite_cohort(mention_dois, works, corpus, institutions), "cohort-citations"), doi_metadata)
    if repository_subjects is not None:
        cited = fill_subjects_by_repository(cited, repository_subjects)
    return cited.select(*consolidated_columns(list(institutions)))


EXPORTED_COLUMNS = [
    "target", "PMCID", "cited_repository", "cited_is_doi", "citing_doi", "cited_subjects", "cited_title",
    "citing_openalex_id", "corpus_id", "corpus_has_affils", "doi_api_has_affils", "publication_year",
]


def citations_export(mention_dois: DataFrame, works: DataFrame, corpus: DataFrame, doi_metadata: DataFrame,
                     repository_subjects: DataFrame, institutions: Sequence[str] = ()) -> DataFrame:
    """The consolidated citations of all works, or of those with one of ``institutions`` in their lineage.

    One row per mention and matching assertion, as other tools read it: without
    flags per institution.  Only a choice of institutions needs ``works`` with
    a ``lineage``.
    """
    if institutions:
        works = works.filter(F.arrays_overlap("lineage", F.array(*[F.lit(url) for url in institutions])))
    citing = works.filter(F.col("doi").isNotNull()).select(
        F.col("doi").alias("DOI"), F.col("openalex_id").alias("citing_openalex_id"),
        F.year("publication_date").alias("publication_year"))
    cited = (match_corpus(mention_dois.join(citing, on="DOI"), corpus)
             .withColumnsRenamed({"accession_number": "target", "DOI": "citing_doi", "repository_europepmc": "cited_repository"})
             .withColumn("cited_is_doi", clean_doi("target").isNotNull()))
    cited = materialize(cited, "work-citations")
    return fill_subjects_by_repository(fill_cited_metadata(cited, doi_metadata), repository_subjects).select(*EXPORTED_COLUMNS)


def dedup_citations(citations: DataFrame) -> DataFrame:
    """One citation per (target_upper, citing_doi): the first by corpus_id, target, PMCID."""
    return keep_first(citations, ["target_upper", "citing_doi"], ["corpus_id", "target", "PMCID"])


def institution_citation_summary(citations: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Per institution: citations, citing publications and cited datasets.

    ``num_unique_cited`` counts distinct (dataset, all flags) combinations,
    which counts a dataset twice when one single-institution and one joint
    paper cite it; ``num_distinct_cited`` is the true distinct count.
    """
    flags = [affiliation_flag(lb) for lb in labels]
    rows = label_rows(citations.select("target_upper", "citing_doi", *flags), list(labels))
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("num_citations"),
        F.count_distinct("citing_doi").alias("num_citing"),
        F.count_distinct(F.struct("target_upper", *flags)).alias("num_unique_cited"),
        F.count_distinct("target_upper").alias("num_distinct_cited"))


def citations_per_year(citations: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Citations per institution and citing year; years without citations are absent."""
    flags = [affiliation_flag(lb) for lb in labels]
    rows = label_rows(citations.filter(F.col("publication_year").isNotNull())
                      .select("publication_year", *flags), list(labels))
    return rows.groupBy("label", "publication_year").agg(F.count(F.lit(1)).alias("n"))


def subject_counts(citations: DataFrame) -> DataFrame:
    """One count per (citation, subject), as a frequency table."""
    subjects = citations.select(F.explode(F.array_distinct("cited_subjects")).alias("subject")).filter(F.col("subject").isNotNull())
    return subjects.groupBy("subject").agg(F.count(F.lit(1)).alias("n"))


def institution_domain_counts(citations: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Citations per (institution, citing work's topic domain); unknown domains are left out."""
    flags = [affiliation_flag(lb) for lb in labels]
    rows = label_rows(citations.filter(F.col("citing_topic_domain").isNotNull())
                      .select("citing_topic_domain", *flags), list(labels))
    return rows.groupBy("label", "citing_topic_domain").agg(F.count(F.lit(1)).alias("n"))


def top_k_with_other(counts: DataFrame, key: str, k: int, other: str = "other") -> DataFrame:
    """Keep the ``k`` largest counts by name; sum the rest (and a real ``other``) as ``other``.

    ``counts`` is an aggregate (one row per ``key`` with ``n``), so the
    ranking window runs over the small aggregate, not over raw rows.
    """
    ranked = counts.withColumn("__rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col(key).asc())))
    bucket = F.when(F.col("__rank") <= k, F.col(key)).otherwise(F.lit(other))
    merged = ranked.groupBy(bucket.alias(key)).agg(F.sum("n").alias("n"),
                                                   F.min("__rank").alias("__order"))
    is_other = (F.col(key) == other)
    return merged.orderBy(is_other.asc(), F.col("n").desc(), F.col(key).asc()).drop("__order")


def top_repositories(citations: DataFrame, label: str, k: int = 11) -> DataFrame:
    """Top ``k`` cited repositories of one institution, named up to the first ';'."""
    rows = citations.filter(F.col(affiliation_flag(label)) & F.col("cited_repository").isNotNull())
    names = rows.select(F.substring_index("cited_repository", ";", 1).alias("cited_repository"))
    counts = names.groupBy("cited_repository").agg(F.count(F.lit(1)).alias("n"))
    return top_k_with_other(counts, "cited_repository", k)


def corpus_citing_works(corpus: DataFrame, works: DataFrame, repository: str) -> DataFrame:
    """One repository's assertions with those attributes of the citing work that ``works`` has (left join on DOI text)."""
    rows = select_repository(corpus, "repository", repository)
    w = works.filter(F.col("doi").isNotNull()).select(
        F.col("doi").alias("publication"), "publication_date",
        *[F.col(k).alias(v) for k, v in CITING_WORK_COLUMNS.items() if k in works.columns])
    joined = rows.join(w, on="publication", how="left")
    return joined.withColumns({
        "target_upper": F.upper("dataset"),
        "publication_year": F.year("publication_date"),
        "corpus_has_affils": F.coalesce(F.size("affiliations") > 0, F.lit(False)),
    }).withColumnsRenamed({"funders": "cited_funders", "subjects": "cited_subjects"}).drop("publication_date")


def attach_contacts(citations: DataFrame, contacts: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Depositor contacts by accession (left join on target_upper = acc).

    ``counted`` may be a cheaper table with the same ``target_upper`` values, to find the most cited ones in.
    """
    return spread_left_join(citations, contacts.withColumnRenamed("acc", "target_upper"), "target_upper", counted)


def top_field_shares(citations: DataFrame, k: int = 21) -> DataFrame:
    """Top ``k`` citing fields plus ``other``, with share of the non-null total and a label."""
    rows = citations.filter(F.col("citing_topic_field").isNotNull())
    counts = rows.groupBy(F.col("citing_topic_field").alias("field")).agg(F.count(F.lit(1)).alias("n"))
    top = top_k_with_other(counts, "field", k)
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    shares = top.withColumn("share", F.col("n") / total)
    label = F.format_string("%s (%.1f%%)", F.col("field"), F.col("share") * 100)
    return shares.withColumn("label", label).orderBy((F.col("field") == "other").asc(),
                                                     F.col("n").desc(), F.col("field").asc())


def cited_doi_worklist(mention_dois: DataFrame, works: DataFrame) -> DataFrame:
    """Distinct dataset DOIs that the works cite, as mined: the list to look up in the DOI registries."""
    cited = mention_dois.filter((F.col("repository_europepmc") == "doi") & F.col("accession_number").isNotNull())
    return (cited.join(works.select(F.col("doi").alias("DOI")), on="DOI", how="left_semi")
            .select(F.col("accession_number").alias("doi")).distinct())


def citations_outside_years(matches: DataFrame, works: DataFrame, first: int, last: int) -> DataFrame:
    """Per institution, citations by works published before ``first`` or after ``last``; undated works are left out.

    Citations are counted per work before the join, so a much-citing work is one row in it.
    """
    outside = works.filter(~F.year("publication_date").between(first, last)).select(F.col("doi").alias("DOI"), "lineage")
    cites = matches.groupBy("DOI").agg(F.count(F.lit(1)).alias("n"))
    return (cites.join(outside, on="DOI").select(F.explode("lineage").alias("institution"), "n")
            .groupBy("institution").agg(F.sum("n").alias("n")))


def institution_citation_rates(mention_dois: DataFrame, works: DataFrame) -> DataFrame:
    """Per institution: works, distinct citations of DOIs and of accession numbers, and citations per work."""
    pairs = (mention_dois.filter(F.col("DOI").isNotNull()).groupBy("DOI", F.upper("accession_number").alias("target"))
             .agg(F.max(clean_doi("accession_number").isNotNull()).alias("is_doi")))
    cites = pairs.groupBy("DOI").agg(F.count_if("is_doi").alias("dois"), F.count_if(~F.col("is_doi")).alias("accessions"))
    output = works.filter(F.col("doi").isNotNull()).select(F.col("doi").alias("DOI"), "lineage").join(cites, on="DOI", how="left")
    rates = (output.select(F.explode("lineage").alias("institution"), "dois", "accessions").groupBy("institution")
             .agg(F.count(F.lit(1)).alias("num_works"), F.coalesce(F.sum("dois"), F.lit(0)).alias("num_doi_citations"),
                  F.coalesce(F.sum("accessions"), F.lit(0)).alias("num_accession_citations")))
    return rates.withColumn("citations_per_work",
                            (F.col("num_doi_citations") + F.col("num_accession_citations")) / F.col("num_works"))
