"""What models are fitted on: labelled documents, and the most frequent entries of a count table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    size: int) -> DataFrame:
    """(doc_id, label, text) of at most ``size`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so it is the same on every run.
    Its ids are few (``size`` bounds them), which is why they are broadcast
    and the documents are not shuffled.  Rows whose id or label is null, or
    whose label is not 0 or 1, take no part.
    """
    known = (labels.select(F.col("doc_id").alias("doc_id"), F.col(label).cast("double").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0)
                    & (fold(F.col("doc_id"), folds) != held_out))
             .dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "label", "text"))


def most_frequent(counts: DataFrame, column: str, size: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``column``, as many as fit in ``size``.

    The cut is a level of the count, found from a histogram of at most a few
    hundred levels, so nothing is sorted.  Rows at one level stay or go together.
    """
    level = F.floor(F.log2(column) * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect()
    least, kept = 1 << 20, 0
    for row in sorted(levels, key=lambda row: -row.level):
        kept += row.rows
        if kept > size:
            break
        least = row.level
    return counts.where(level >= least)
