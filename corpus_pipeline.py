"""Prepare a training corpus: five stages, each over all that the one before has kept.

A stage is a function of (spark, docs, tables_folder).  Its result is written as
Parquet and read again as the next stage's ``docs``, so a lost executor costs at
most one stage.  All stages but the last return the columns of ``docs``.  Rows
with a null text pass every filter; rows with a null doc_id pass those that
compare documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from citeweave.llm.vocabulary import read_tokenizer
from citeweave.session import materialize


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to a list of ids by ``how``, without a clash of column names."""
    return docs.join(ids.select(F.col("doc_id").alias("__id")), docs["doc_id"] == F.col("__id"), how)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; without labels, nothing is known and all stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return toxicity.add_toxicity(docs, model, "__toxicity").where("`__toxicity` <= 0.5").drop("__toxicity")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more."""
    dropped = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return _only(docs, dropped, "left_anti")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _only(docs, decontamination.benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs, personal_data.fit_personal_data(docs), "__masked")
    new = {"text": F.col("__masked"), "n_chars": F.when(F.col("n_chars").isNotNull(), F.length("__masked"))
           .cast(dict(docs.dtypes).get("n_chars", "long"))} if "n_chars" in docs.columns else {"text": F.col("__masked")}
    return masked.withColumns(new).select(*[F.col(f"`{name}`") for name in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids (little-endian unsigned 32-bit integers) and their number."""
    return (bpe.add_tokens(docs, read_tokenizer(spark), "token_ids")
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
