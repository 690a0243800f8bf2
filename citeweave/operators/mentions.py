"""Text-mined mentions, the article id crosswalk, and their match to the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.identifiers import clean_doi, null_if_token, required_doi
from citeweave.operators.corpus import corpus_match_keys, corpus_publication_dois
from citeweave.operators.dedup import keep_first

# Texts that a CSV reader with pandas' default missing-value handling reads as
# null.  Mention files are exported that way, so these tokens mean "missing".
MISSING_VALUE_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

MENTION_COLUMNS = ["accession_number", "PMCID", "EXTID", "SOURCE", "repository_europepmc"]


def missing_tokens_to_null(df: DataFrame, columns: Sequence[str] | None = None,
                           tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Replace missing-value tokens by null in the given (default: all string) columns."""
    names = columns if columns is not None else [f.name for f in df.schema.fields
                                                  if f.dataType.simpleString() == "string"]
    return df.withColumns({c: null_if_token(c, list(tokens)) for c in names})


def mention_rows(raw: DataFrame) -> DataFrame:
    """Raw mention rows in the mention schema, missing-value tokens as null.

    ``raw`` holds ``repository`` (the file's repository name) and the four
    mention columns, all as text.
    """
    renamed = raw.select(
        F.col("accession_number"), F.col("PMCID"), F.col("EXTID"), F.col("SOURCE"),
        F.col("repository").alias("repository_europepmc"))
    return missing_tokens_to_null(renamed, MENTION_COLUMNS)


def dedup_mentions(mentions: DataFrame) -> DataFrame:
    """One mention per (PMCID, accession_number), across repositories.

    Rows without a PMCID are dropped.  Accessions compare case-sensitively and
    a null accession is one group per PMCID.  The kept row is the first by
    repository name, then EXTID, then SOURCE (nulls last).
    """
    return keep_first(mentions.filter(F.col("PMCID").isNotNull()),
                      ["PMCID", "accession_number"],
                      ["repository_europepmc", "EXTID", "SOURCE"])


def repository_conflicts(mentions: DataFrame) -> DataFrame:
    """(PMCID, accession_number) pairs filed under two or more repositories.

    ``dedup_mentions`` keeps one row per pair, so this lists the pairs it
    merged across repositories: the sorted distinct repository names and
    their number.  Keys are as in ``dedup_mentions`` (PMCID required,
    accessions case-sensitive).  The set per pair is bounded by the number
    of repositories and is combined map-side, so a hot accession stays cheap.
    """
    grouped = (mentions.filter(F.col("PMCID").isNotNull())
               .groupBy("PMCID", "accession_number")
               .agg(F.array_sort(F.collect_set("repository_europepmc")).alias("repositories")))
    return (grouped.withColumn("n_repositories", F.size("repositories").cast("bigint"))
            .filter(F.col("n_repositories") > 1))


def normalize_dois(df: DataFrame, col: str = "DOI", out: str = "doi_clean", on_error: str = "null") -> DataFrame:
    """Add the canonical DOI of ``col``: null when it is not a DOI or, with ``on_error="raise"``, a failed job."""
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be null or raise, not {on_error!r}")
    return df.withColumn(out, required_doi(col) if on_error == "raise" else clean_doi(col))


def clean_crosswalk(raw: DataFrame) -> DataFrame:
    """PMID/PMCID/DOI crosswalk: complete rows, clean DOIs, one row per (PMCID, DOI).

    Rows lacking PMCID or DOI are dropped first; an uncleanable DOI then
    becomes null and its row stays.  The row kept per (PMCID, DOI) is the one
    with the smallest PMID.
    """
    complete = raw.select("PMID", "PMCID", "DOI").dropna(subset=["PMCID", "DOI"])
    cleaned = complete.withColumn("DOI", clean_doi("DOI"))
    return keep_first(cleaned, ["PMCID", "DOI"], ["PMID"])


def attach_publication_doi(mentions: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add PMID and DOI of the citing article by PMCID (left join, fans out)."""
    return mentions.join(crosswalk.select("PMCID", "PMID", "DOI"), on="PMCID", how="left") \
        .select(*MENTION_COLUMNS, "PMID", "DOI")


def match_corpus(mention_dois: DataFrame, corpus: DataFrame) -> DataFrame:
    """Link each mention to every assertion with its publication DOI and accession.

    The keys are (DOI, upper-cased accession); null never matches null.  One
    row per mention and matching assertion; an unmatched mention keeps one
    row with null corpus columns.
    """
    keys = corpus_match_keys(corpus)
    left = mention_dois.withColumn("target_upper", F.upper("accession_number"))
    return left.join(keys, on=["DOI", "target_upper"], how="left")


def repository_coverage(mention_dois: DataFrame, corpus: DataFrame) -> DataFrame:
    """Share of each mention repository's rows that the corpus holds.

    ``row_count_europepmc`` counts rows after the crosswalk fan-out;
    ``count_matched_in_corpus`` counts matching assertions, so two assertions
    for one mention count twice and the fraction may exceed 1.
    ``names_in_corpus`` is the sorted set of matched corpus repository names.
    The corpus is first reduced to one row per key, so the mentions are read
    and joined once.
    """
    held = corpus_match_keys(corpus).groupBy("DOI", "target_upper").agg(
        F.count(F.lit(1)).alias("__n"), F.collect_set("corpus_repository").alias("__names"))
    joined = (mention_dois.select("repository_europepmc", "DOI", F.upper("accession_number").alias("target_upper"))
              .join(held, on=["DOI", "target_upper"], how="left"))
    # Per set of names first, so that few rows carry arrays.
    sets = joined.groupBy("repository_europepmc", "__names").agg(F.count(F.lit(1)).alias("rows"), F.sum("__n").alias("n"))
    count = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return sets.groupBy("repository_europepmc").agg(
        F.sum("rows").alias("row_count_europepmc"), count.alias("count_matched_in_corpus"),
        (count / F.sum("rows")).alias("pct_matched_in_corpus"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("__names")))).alias("names_in_corpus"))


def mentions_outside_corpus(mention_dois: DataFrame, corpus: DataFrame) -> DataFrame:
    """Mentions whose citing DOI is not a corpus publication DOI; null DOIs stay."""
    # Null DOIs match nothing: they get keys of their own, so that they do not meet in one partition.
    key = F.coalesce("DOI", F.concat(F.lit("\n"), F.xxhash64(*mention_dois.columns)))
    known = corpus_publication_dois(corpus).select(F.col("DOI").alias("__key"))
    return mention_dois.withColumn("__key", key).join(known, on="__key", how="left_anti").select(*mention_dois.columns)


def corpus_unmatched(corpus: DataFrame, matches: DataFrame) -> DataFrame:
    """Assertions that no mention matched."""
    matched_ids = matches.select(F.col("corpus_id").alias("id")).filter(F.col("id").isNotNull())
    return corpus.join(matched_ids, on="id", how="left_anti")


def doi_overlap(corpus: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """How many distinct corpus publication DOIs the crosswalk holds, and the share."""
    known = crosswalk.select("DOI").filter(F.col("DOI").isNotNull()).distinct() \
        .withColumn("in_crosswalk", F.lit(True))
    flagged = corpus_publication_dois(corpus).join(known, on="DOI", how="left")
    return flagged.agg(
        F.count(F.lit(1)).alias("num_corpus_dois"),
        F.count_if(F.col("in_crosswalk").isNotNull()).alias("num_with_pmcid"),
    ).withColumn("share", F.try_divide(F.col("num_with_pmcid").cast("double"), F.col("num_corpus_dois")))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null and non-null counts per column, one row per column name."""
    names = list(columns) if columns is not None else df.columns
    aggs = []
    for c in names:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count(F.col(c)).alias(f"{c}__not_null"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__null").alias("num_null"),
                              F.col(f"{c}__not_null").alias("num_not_null")) for c in names])
    return wide.select(F.inline(rows))


def value_counts(df: DataFrame, col: str, dropna: bool = True, name: str = "n") -> DataFrame:
    """Frequency table of ``col``, largest first, then by value."""
    rows = df.filter(F.col(col).isNotNull()) if dropna else df
    return (rows.groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(col).asc_nulls_last()))


def repository_co_citations(mentions: DataFrame) -> DataFrame:
    """Pairs of repositories that articles mention together, with the articles that mention both or either.

    Articles are first counted per set of repositories.  There are few
    different sets, and only these are expanded to pairs.
    """
    sets = (mentions.filter(F.col("repository_europepmc").isNotNull()).groupBy("PMCID")
            .agg(F.array_sort(F.collect_set("repository_europepmc")).alias("names"))
            .groupBy("names").agg(F.count(F.lit(1)).alias("n")))
    single = sets.select(F.explode("names").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("total"))
    pairs = (sets.select("names", "n", F.explode("names").alias("repository_a"))
             .select("repository_a", "n", F.explode("names").alias("repository_b")).filter("repository_a < repository_b")
             .groupBy("repository_a", "repository_b").agg(F.sum("n").alias("num_both")))
    for end in "ab":
        pairs = pairs.join(single.select(F.col("name").alias(f"repository_{end}"), F.col("total").alias(f"total_{end}")), f"repository_{end}")
    return pairs.withColumn("num_either", F.expr("total_a + total_b - num_both")).select(
        "repository_a", "repository_b", "num_both", "num_either", (F.col("num_both") / F.col("num_either")).alias("similarity"))
