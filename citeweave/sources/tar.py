"""Scan tar archives of gzipped JSON-lines members.

Spark has no tar reader, and ``binaryFile`` loads whole files (at most 2 GiB),
so the scan runs in three distributed steps:

1. list the archives with the ``binaryFile`` source, reading only their paths
   and lengths;
2. index each archive on an executor: walk the tar headers (seeking over
   member data) and emit one row per member with its data offset and size;
3. spread the members over tasks and stream each one from its offset,
   gunzipping on the fly and emitting lines in bounded Arrow batches tagged
   with archive, member and 1-based line number.

Parsing the JSON of each line is then an ordinary ``from_json`` in the JVM.
Executors open files through ``pyarrow.fs``, so local, HDFS and object-store
paths work alike.
"""

from __future__ import annotations

import gzip
import io
import tarfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MEMBER_SCHEMA = StructType([
    StructField("archive_path", StringType()),
    StructField("archive", StringType()),
    StructField("member", StringType()),
    StructField("offset", LongType()),
    StructField("size", LongType()),
])

LINE_SCHEMA = StructType([
    StructField("archive", StringType()),
    StructField("member", StringType()),
    StructField("line", LongType()),
    StructField("value", StringType()),
])

LINES_PER_BATCH = 10_000


def _open(path: str):
    """A seekable binary stream for a Hadoop-style path or URI."""
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem().open_input_file(local)
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


class _Window(io.RawIOBase):
    """Read-only view of ``size`` bytes of a stream starting at ``offset``."""

    def __init__(self, raw, offset: int, size: int):
        self._raw, self._left = raw, size
        raw.seek(offset)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if self._left <= 0:
            return 0
        data = self._raw.read(min(len(buffer), self._left))
        n = len(data)
        buffer[:n] = data
        self._left -= n
        return n


def index_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per archive path, one row per regular member: name, data offset and size."""
    for batch in batches:
        rows = []
        for path in batch["path"]:
            with _open(path) as raw, tarfile.open(fileobj=raw, mode="r:") as archive:
                name = path.rstrip("/").rsplit("/", 1)[-1]
                for info in archive:
                    if info.isfile():
                        rows.append((path, name, info.name, info.offset_data, info.size))
        yield pd.DataFrame(rows, columns=[f.name for f in MEMBER_SCHEMA.fields])


def stream_member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of each member (gunzipped when its name ends in .gz), in bounded batches."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            with _open(row.archive_path) as raw:
                stream = io.BufferedReader(_Window(raw, int(row.offset), int(row.size)), 1 << 20)
                if row.member.endswith(".gz"):
                    stream = gzip.GzipFile(fileobj=stream)
                lines, numbers = [], []
                for number, line in enumerate(io.TextIOWrapper(stream, encoding="utf-8"), start=1):
                    line = line.rstrip("\r\n")
                    if not line:
                        continue
                    lines.append(line)
                    numbers.append(number)
                    if len(lines) >= LINES_PER_BATCH:
                        yield pd.DataFrame({"archive": row.archive, "member": row.member,
                                            "line": numbers, "value": lines})
                        lines, numbers = [], []
                if lines:
                    yield pd.DataFrame({"archive": row.archive, "member": row.member,
                                        "line": numbers, "value": lines})


def list_archives(spark: SparkSession, path: str, glob: str = "*.tar", recursive: bool = False,
                  exclude_prefixes: Sequence[str] = ()) -> DataFrame:
    """Archive paths (and byte lengths) under ``path``, minus excluded name prefixes."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", recursive).load(path).select("path", "length"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    for prefix in exclude_prefixes:
        listing = listing.filter(~name.startswith(prefix))
    return listing


def read_tar_jsonl(spark: SparkSession, path: str, schema: str | StructType, glob: str = "*.tar",
                   recursive: bool = False, exclude_prefixes: Sequence[str] = ()) -> DataFrame:
    """Records of gzipped JSON-lines members of tar archives.

    Each record carries ``archive`` (archive file name), ``member`` and
    ``line`` (1-based line within the member), which give a total order for
    "first row" rules downstream.  A line that is not valid JSON fails the read.
    """
    archives = list_archives(spark, path, glob, recursive, exclude_prefixes)
    n_archives = max(1, spark.sparkContext.defaultParallelism)
    members = archives.repartition(n_archives).mapInPandas(index_members, MEMBER_SCHEMA)
    spread = members.repartition(max(1, spark.sparkContext.defaultParallelism), "archive_path", "member")
    lines = spread.mapInPandas(stream_member_lines, LINE_SCHEMA)
    parsed = lines.select("archive", "member", "line", F.from_json("value", schema, {"mode": "FAILFAST"}).alias("r"))
    return parsed.select("r.*", "archive", "member", "line")
