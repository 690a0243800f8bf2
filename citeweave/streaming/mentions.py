"""Incremental mention ingest with Structured Streaming.

Mention rows arrive as files in a landing folder, in any order and any batch
split.  The stream keeps, per (PMCID, accession_number), the first row by
repository, EXTID, SOURCE - the same choice as the batch ingest - as a
streaming aggregate whose state lives in the checkpoint.  Each micro-batch's
changed keys are written to ``<output>/batch_id=<n>``; a replayed batch
overwrites its own folder, so a restart neither loses nor repeats rows.
Reading the table takes the first row per key over all batch folders, which
equals the batch result because "first" is a minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from citeweave.operators.mentions import MENTION_COLUMNS, dedup_mentions, mention_rows
from citeweave.session import scratch_path
from citeweave.sources.files import MENTION_FILE_SCHEMA, MENTION_FILE_SCHEMA_COLUMNS

# Raw mention rows as landed: the repository the row was filed under and the
# four mention columns, all text.
RAW_MENTION_SCHEMA = StructType([
    StructField("repository", StringType()),
    StructField("accession_number", StringType()),
    StructField("PMCID", StringType()),
    StructField("EXTID", StringType()),
    StructField("SOURCE", StringType()),
])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def mention_source(spark: SparkSession, folder: str, file_glob: str | None = None,
                   fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of mention files landing in ``folder``."""
    # A CSV file holds one repository's mentions and is named after it.
    reader = spark.readStream.schema(MENTION_FILE_SCHEMA if fmt == "csv" else RAW_MENTION_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", True)
        repository = F.regexp_replace(F.col("_metadata.file_name"), r"\.csv(\.gz)?$", "")
        return reader.load(folder).select(repository.alias("repository"), *MENTION_FILE_SCHEMA_COLUMNS)
    return reader.load(folder)


def start_mention_ingest(spark: SparkSession, source: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, use_rocksdb: bool = True) -> StreamingQuery:
    """Start the deduplicating stream from ``source`` into ``output``."""
    if use_rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    deduplicated = dedup_mentions(mention_rows(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = (deduplicated.writeStream.outputMode("update")
              .foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_mention_table(spark: SparkSession, output: str) -> DataFrame:
    """The deduplicated mention table from all written batches."""
    updates = spark.read.parquet(output).select(*MENTION_COLUMNS)
    return dedup_mentions(updates)


def mention_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ingest over the landed mention table and read the result.

    All files that have landed go into one micro-batch: each batch opens and
    commits the whole state, so a batch per file would take longer the more
    files the table has.  The checkpoint and output go to fresh folders under
    the session's checkpoint folder.
    """
    output = scratch_path(spark, "mention-stream-out")
    checkpoint = scratch_path(spark, "mention-stream-ckpt")
    # A pattern, so that the table may be one file or a folder of part files.
    source = mention_source(spark, f"{folder.rstrip('/')}/text_mentions[.]parquet")
    query = start_mention_ingest(spark, source, output, checkpoint)
    query.awaitTermination()
    return read_mention_table(spark, output)
