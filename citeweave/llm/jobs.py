"""Table-level jobs over a folder of landed tables, with the parameters used in production.

Each job takes (spark, tables_folder) and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import (bpe, decontamination, language_model, near_duplicates, nearest, personal_data, quality, source_audit,
                           token_counts, toxicity, url_rules, whitening)
from citeweave.llm.labels import fold
from citeweave.llm.vocabulary import read_tokenizer


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _judged(scored: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scored.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels"))
    return _judged(toxicity.add_toxicity(documents, model), toxicity.FOLDS, toxicity.HELD_OUT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, _table(spark, folder, "labels"))
    return _judged(quality.add_quality(documents, model), quality.FOLDS, quality.HELD_OUT)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, similarity=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed a 512-token window: doc_id, n_bytes, n_tokens, over_limit."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.add_token_counts(documents, read_tokenizer(spark))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.add_tokens(documents, read_tokenizer(spark), decoded="decoded")
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans as text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.add_personal_data(documents, personal_data.fit_personal_data(documents))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, personal_data.KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s["exact"])).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, matched, windows."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


# (verdict, host, path prefix) of the curated URL rules.
CURATED_URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
                     ("allow", "org", "/fr/")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed: page_id, host, path, rule, verdict."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), CURATED_URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one: query_id, rank, vec_id, score."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest.nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the corpus predicts each document: doc_id, n_words, log_score and the mean log score of a word."""
    scored = language_model.corpus_scores(_table(spark, folder, "documents"))
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif(F.col("n_words"), F.lit(0)))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their 32 leading components, scaled to unit variance: one row per vector and component.

    Entries are fixed-point numbers with a step of 1/64, so sums over any
    number of vectors are exact.  Vectors that are null or hold a null or
    non-finite entry take no part.
    """
    entry = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    vectors = (_table(spark, folder, "embeddings").where(whitening.complete(F.col("embedding")))
               .select("vec_id", entry.alias("vector")))
    model = whitening.fit_whitening(vectors)
    shares = F.lit([float(share) for share in model.explained]).cast("array<double>")
    return (whitening.add_whitened(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, "place").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each (lang, source) differs from its language's other sources, and by which terms."""
    return source_audit.source_divergence(_table(spark, folder, "documents"))
