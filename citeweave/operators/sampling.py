"""Reproducible samples for manual review.

Keys are ranked by the MD5 of ``"<seed>:<key>"``, so a sample depends only on
the seed and the set of keys, never on row order or partitioning, and the
same ranking can be computed in SQL.  Per-group top-n uses a ``row_number``
filter, which Spark evaluates with a group limit on each task before the
shuffle, so a large group never ships more than n keys per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.corpus import corpus_publication_dois, select_repository

AUDIT_COLUMNS = [
    "pool", "repository", "doi_index", "DOI", "accession_number", "found_in_corpus", "PMCID",
    "EXTID", "SOURCE", "repository_europepmc", "PMID", "target_upper", "corpus_id", "corpus_repository",
]


def sample_hash(key: Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<key>"``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def sample_rows(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The first ``n`` distinct non-null keys by hash (ties by key), with 1-based ``rank``.

    All keys are returned when there are fewer than ``n``.
    """
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct() \
        .withColumn("__h", sample_hash(F.col(key), seed))
    top = distinct.orderBy("__h", key).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("__h", key)).cast("bigint"))
    return ranked.select(key, "rank")


def sample_accessions(corpus: DataFrame, repository: str, n: int = 500, seed: int = 12) -> DataFrame:
    """A reproducible sample of distinct upper-cased accessions one repository's citations name."""
    rows = select_repository(corpus, "repository", repository).filter(~F.col("dataset_is_doi"))
    return sample_rows(rows.select(F.upper("dataset").alias("accession")), "accession", n, seed)


def sample_per_group(keys: DataFrame, groups: list[str], key: str, n: int, seed: int) -> DataFrame:
    """Up to ``n`` distinct non-null keys per group, with ``doi_index``.

    ``doi_index`` numbers the sampled keys of a group from 0 in sorted key
    order.
    """
    distinct = keys.select(*groups, key).filter(F.col(key).isNotNull()).distinct()
    ranked = distinct.withColumn("__r", F.row_number().over(
        Window.partitionBy(*groups).orderBy(sample_hash(F.col(key), seed), F.col(key))))
    chosen = ranked.filter(F.col("__r") <= n).drop("__r")
    return chosen.withColumn("doi_index", (F.dense_rank().over(
        Window.partitionBy(*groups).orderBy(key)) - 1).cast("bigint"))


def audit_sample(matches: DataFrame, corpus: DataFrame, unmatched: DataFrame,
                 n: int = 50, seed: int = 113) -> DataFrame:
    """Cluster samples of citing DOIs for review, three pools per repository.

    * ``matched``: DOIs with at least one corpus match, per mention repository;
    * ``outside_corpus``: DOIs that are not corpus publication DOIs;
    * ``corpus_unmatched``: publications of assertions no mention matched,
      per lower-cased corpus repository.

    The two mention pools return every match row of the repository whose DOI
    was drawn; the corpus pool returns the drawn assertions.  Each row has
    ``found_in_corpus`` and the ``doi_index`` of its DOI within the sample.
    """
    rows = matches.withColumn("found_in_corpus", F.col("corpus_id").isNotNull()) \
        .withColumn("repository", F.col("repository_europepmc"))
    matched_keys = rows.filter(F.col("found_in_corpus")).select("repository", "DOI") \
        .withColumn("pool", F.lit("matched"))
    outside_keys = rows.join(corpus_publication_dois(corpus), on="DOI", how="left_anti") \
        .select("repository", "DOI").withColumn("pool", F.lit("outside_corpus"))
    drawn = sample_per_group(matched_keys.unionByName(outside_keys), ["pool", "repository"], "DOI", n, seed)
    mention_rows = rows.join(drawn, on=["repository", "DOI"], how="inner")

    corpus_rows = unmatched.select(
        F.lower("repository").alias("repository"), F.col("publication").alias("DOI"),
        F.col("dataset").alias("accession_number"), F.lit(False).alias("found_in_corpus"),
        F.upper("dataset").alias("target_upper"), F.col("id").alias("corpus_id"),
        F.col("repository").alias("corpus_repository"))
    corpus_drawn = sample_per_group(corpus_rows.filter(F.col("repository").isNotNull())
                                    .select("repository", "DOI").withColumn("pool", F.lit("corpus_unmatched")),
                                    ["pool", "repository"], "DOI", n, seed)
    corpus_sample = corpus_rows.join(corpus_drawn, on=["repository", "DOI"], how="inner")
    return mention_rows.unionByName(corpus_sample, allowMissingColumns=True).select(*AUDIT_COLUMNS)
