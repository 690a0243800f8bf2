"""Writers: Parquet tables, JSON-lines parts, CSV reports and identifier lists."""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def write_parquet(df: DataFrame, path: str, max_rows: int | None = None, mode: str = "overwrite") -> None:
    """Parquet output, files capped at ``max_rows`` records when given."""
    writer = df.write.mode(mode)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", max_rows)
    writer.parquet(path)


def write_jsonl(df: DataFrame, path: str, max_rows: int | None = None, mode: str = "overwrite",
                compression: str | None = "gzip") -> None:
    """JSON-lines output; null fields are written as null, not dropped."""
    writer = df.write.mode(mode).option("ignoreNullFields", False)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", max_rows)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Replace array, map and struct columns by their JSON text (CSV holds no lists)."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType))
        else F.col(f.name) for f in df.schema.fields])


def write_csv_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV with list columns as JSON text."""
    nested_as_json(df).write.mode(mode).option("header", True).option("escape", '"').csv(path)


def write_id_list(df: DataFrame, col: str, path: str, mode: str = "overwrite") -> None:
    """One identifier per line, no header."""
    df.select(F.col(col).cast("string")).write.mode(mode).text(path)


_PART = re.compile(r"^part-(\d{5,})\.json\.gz$")


def _hadoop_fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def next_part_number(spark, folder: str) -> int:
    """The first part number not yet used in ``folder`` (0 for a new folder)."""
    jvm, fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return 0
    used = [int(m.group(1)) for st in fs.listStatus(hpath)
            if (m := _PART.match(st.getPath().getName()))]
    return max(used) + 1 if used else 0


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def _finish_batch(spark, folder: str, manifest: str) -> list[str]:
    """Move the parts of a committed batch that are still in its staging folder; names of all its parts."""
    jvm, fs, path = _hadoop_fs(spark, f"{folder}/{manifest}")
    stream = fs.open(path)
    try:
        batch = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    for staged, name in batch["parts"]:
        source = jvm.org.apache.hadoop.fs.Path(f"{folder}/{batch['staging']}/{staged}")
        if fs.exists(source):
            _move(fs, source, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"))
    return [name for _, name in batch["parts"]]


def append_numbered_jsonl_parts(df: DataFrame, folder: str, max_records: int, batch: str | None = None) -> list[str]:
    """Append gzipped JSON-lines parts numbered from the first unused number, all of them or none.

    Spark writes into a staging folder made by this call.  A manifest then
    lists the staged files with their final names; writing it commits the
    batch, and only then are the files moved into place.  A run that stops in
    between leaves the rest to the next call, whatever that one appends.

    ``batch`` names what is appended: a batch that is committed already is
    not appended again, so a job may be rerun until it succeeds.  Without a
    name every call appends.  Parts in place are never rewritten.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    jvm, fs, root = _hadoop_fs(spark, folder)
    committed = {name: _finish_batch(spark, folder, name)
                 for name in sorted(st.getPath().getName() for st in (fs.listStatus(root) if fs.exists(root) else []))
                 if name.startswith("_batch-")}
    manifest = f"_batch-{hashlib.sha256((batch or uuid.uuid4().hex).encode()).hexdigest()[:32]}"
    if manifest in committed:
        return committed[manifest]
    staging = f"_staging-{uuid.uuid4().hex}"
    write_jsonl(df, f"{folder}/{staging}", max_rows=max_records, mode="errorifexists")
    staged = sorted(name for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/{staging}"))
                    if (name := st.getPath().getName()).startswith("part-"))
    start = next_part_number(spark, folder)
    parts = [(name, f"part-{start + i:05d}.json.gz") for i, name in enumerate(staged)]
    draft = jvm.org.apache.hadoop.fs.Path(f"{folder}/{staging}/manifest")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps({"batch": batch, "staging": staging, "parts": parts}).encode()))
    stream.close()
    _move(fs, draft, jvm.org.apache.hadoop.fs.Path(f"{folder}/{manifest}"))
    names = _finish_batch(spark, folder, manifest)
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{folder}/{staging}"), True)
    return names
