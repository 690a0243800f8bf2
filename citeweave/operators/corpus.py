"""The citation corpus: one row per asserted (publication, dataset) citation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.identifiers import clean_doi
from citeweave.operators.dedup import assert_unique

# Timestamps in the corpus are ISO-8601 with 'Z' or a numeric offset, with or
# without a colon in it.  Seconds and their fraction are optional.
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX]"
ISO_OFFSET = "(Z|[+-][0-9]{2}:?[0-9]{2})$"

CORPUS_COLUMNS = [
    "id", "title", "publisher", "journal", "repository", "publication", "dataset",
    "publication_is_doi", "dataset_is_doi", "publishedDate", "source",
    "affiliations", "funders", "subjects",
]


def parse_iso_timestamp(c: str | Column) -> Column:
    """UTC timestamp of ISO-8601 text; empty or unparseable text gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_OFFSET), F.try_to_timestamp(col, F.lit(ISO_TIMESTAMP_FORMAT)))


def classify_identifiers(df: DataFrame, col: str, keep_raw: bool = True) -> DataFrame:
    """Add ``<col>_value`` (clean DOI, else the raw text) and ``<col>_is_doi``.

    Accessions are never altered: no trimming, no case change.  A null value
    gives a null ``<col>_value`` and ``false``.  With ``keep_raw=False`` the
    column itself is replaced by its value form.
    """
    cleaned = clean_doi(col)
    value = F.coalesce(cleaned, F.col(col))
    flag = cleaned.isNotNull()
    if keep_raw:
        return df.withColumns({f"{col}_value": value, f"{col}_is_doi": flag})
    return df.withColumns({col: value, f"{col}_is_doi": flag})


def flatten_corpus(raw: DataFrame) -> DataFrame:
    """Typed corpus table from raw assertion records.

    Struct titles become plain columns (a null struct gives null), both ends
    are classified as DOI or accession, and ``publishedDate`` is parsed.
    The three list columns pass through unchanged.
    """
    pub_clean = clean_doi("publication")
    ds_clean = clean_doi("dataset")
    return raw.select(
        F.col("id"),
        F.col("title"),
        F.col("publisher.title").alias("publisher"),
        F.col("journal.title").alias("journal"),
        F.col("repository.title").alias("repository"),
        F.coalesce(pub_clean, F.col("publication")).alias("publication"),
        F.coalesce(ds_clean, F.col("dataset")).alias("dataset"),
        pub_clean.isNotNull().alias("publication_is_doi"),
        ds_clean.isNotNull().alias("dataset_is_doi"),
        parse_iso_timestamp("publishedDate").alias("publishedDate"),
        F.col("source"),
        F.col("affiliations"),
        F.col("funders"),
        F.col("subjects"),
    )


def checked_corpus(raw: DataFrame) -> DataFrame:
    """``flatten_corpus`` after verifying that assertion ids are unique."""
    assert_unique(raw, ["id"], "citation assertions")
    return flatten_corpus(raw)


def corpus_doi_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (doi_source, doi_target) where publication and dataset both clean."""
    return (raw.select(clean_doi("publication").alias("doi_source"),
                       clean_doi("dataset").alias("doi_target"))
            .dropna()
            .distinct())


def doi_pairs_of_corpus(corpus: DataFrame) -> DataFrame:
    """Distinct (doi_source, doi_target) of a typed corpus where both ends are DOIs."""
    both = corpus.filter(F.col("publication_is_doi") & F.col("dataset_is_doi"))
    return both.select(F.col("publication").alias("doi_source"), F.col("dataset").alias("doi_target")).distinct()


def select_repository(df: DataFrame, col: str, name: str, ignore_case: bool = True) -> DataFrame:
    """Rows of one repository, by exact or case-insensitive name."""
    if ignore_case:
        return df.filter(F.lower(F.col(col)) == name.lower())
    return df.filter(F.col(col) == name)


def corpus_match_keys(corpus: DataFrame) -> DataFrame:
    """Join-ready view of the corpus for matching text-mined mentions.

    Only assertions with both ends present take part.  ``DOI`` is the
    publication (clean when it is a DOI) and ``target_upper`` the upper-cased
    dataset, for DOIs and accessions alike.
    """
    return (corpus
            .filter(F.col("publication").isNotNull() & F.col("dataset").isNotNull())
            .select(
                F.col("publication").alias("DOI"),
                F.upper("dataset").alias("target_upper"),
                F.col("id").alias("corpus_id"),
                F.col("repository").alias("corpus_repository"),
                F.coalesce(F.size("affiliations") > 0, F.lit(False)).alias("corpus_has_affils"),
                F.col("funders").alias("cited_funders"),
                F.col("subjects").alias("cited_subjects"),
            ))


def corpus_accession_repositories(corpus: DataFrame) -> DataFrame:
    """Assertions per repository title among those whose dataset is not a DOI."""
    return (corpus.filter(~F.col("dataset_is_doi") & F.col("repository").isNotNull())
            .groupBy("repository").agg(F.count(F.lit(1)).alias("n")))


def accession_prefix_counts(corpus: DataFrame, repository: str) -> DataFrame:
    """Accession citations of one repository by their first three characters."""
    rows = select_repository(corpus, "repository", repository).filter(~F.col("dataset_is_doi"))
    return (rows.select(F.substring("dataset", 1, 3).alias("prefix"))
            .filter(F.col("prefix").isNotNull())
            .groupBy("prefix").agg(F.count(F.lit(1)).alias("n")))


def accession_multiplicity(corpus: DataFrame, repository: str) -> DataFrame:
    """How often each upper-cased dataset of one repository is cited; null is a value."""
    rows = select_repository(corpus, "repository", repository)
    return (rows.select(F.upper("dataset").alias("accession"))
            .groupBy("accession").agg(F.count(F.lit(1)).alias("n")))


def identifier_worklist(corpus: DataFrame, repository: str) -> DataFrame:
    """Distinct upper-cased accessions the corpus cites for one repository."""
    rows = select_repository(corpus, "repository", repository).filter(~F.col("dataset_is_doi"))
    return (rows.select(F.upper("dataset").alias("accession"))
            .filter(F.col("accession").isNotNull())
            .distinct())


def corpus_publication_dois(corpus: DataFrame) -> DataFrame:
    """Distinct clean publication DOIs of the corpus, as column ``DOI``."""
    return (corpus.filter(F.col("publication_is_doi"))
            .select(F.col("publication").alias("DOI"))
            .distinct())


def source_counts(corpus: DataFrame) -> DataFrame:
    """Assertions per source, split by whether the dataset is a DOI or an accession number; null is a source."""
    return corpus.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("dataset_is_doi").alias("num_doi"),
        F.count_if(F.col("dataset").isNotNull() & ~F.col("dataset_is_doi")).alias("num_accession"))


def repository_distinct_counts(corpus: DataFrame) -> DataFrame:
    """Per repository title, its assertions and the distinct datasets and publications, DOIs counted apart.

    Values are counted once each by grouping, one pass per end, instead of one
    expanded copy of the rows for every count.
    """
    def distinct(end: str, name: str) -> DataFrame:
        values = corpus.groupBy("repository", end).agg(F.count(F.lit(1)).alias("rows"), F.max(f"{end}_is_doi").alias("doi"))
        return values.groupBy("repository").agg(F.sum("rows").alias("n"), F.count(end).alias(f"num_{name}s"),
                                                F.count_if("doi").alias(f"num_{name}_dois"))
    publications = distinct("publication", "publication").withColumnRenamed("repository", "__repository").drop("n")
    return (distinct("dataset", "dataset").join(publications, F.col("repository").eqNullSafe(F.col("__repository")))
            .drop("__repository"))


def citing_doi_worklist(corpus: DataFrame, repository: str) -> DataFrame:
    """Distinct DOIs of the publications that cite one repository's data."""
    return (select_repository(corpus, "repository", repository).filter("publication_is_doi")
            .select(F.col("publication").alias("doi")).distinct())


def accession_kind_citations(corpus: DataFrame, repository: str, prefix: str) -> DataFrame:
    """One repository's assertions of accessions that begin with ``prefix``, which tells the kind of record."""
    rows = select_repository(corpus, "repository", repository).filter(~F.col("dataset_is_doi") & F.col("dataset").startswith(prefix))
    return rows.select("id", "publication", "dataset")
