"""Result tables that several jobs share, kept in the shared folder until an input changes."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import shared_folder

CODE = ("functions", "operators", "plans")  # sub-packages that decide what a stored table holds


@cache
def code_version() -> str:
    """A digest of the package's code, so that a new release does not read what an older one stored."""
    digest = hashlib.sha256()
    for part in CODE:
        folder = files("citeweave") / part
        for file in sorted(folder.iterdir(), key=lambda file: file.name):
            if file.name.endswith(".py"):
                digest.update(file.read_bytes())
    return digest.hexdigest()


def input_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under ``path``; the files themselves are not opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = found.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return ":".join(map(str, [path, *state]))


def stored_table(spark: SparkSession, name: str, inputs: Sequence[str], parameters: object,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` makes from ``inputs`` (paths), computed only if it is not stored yet.

    The stored table's name holds a digest of the input files' state, of
    ``parameters`` (anything JSON can write) and of the package's code.  So
    a changed input or parameter gives a new table, and older ones are never
    read again; they may be deleted at any time when no job runs.  A table
    counts only once Spark has marked it as complete, and each attempt writes
    to a folder of its own: a lost or parallel run does no harm.
    """
    state = json.dumps([code_version(), parameters, *(input_version(spark, path) for path in inputs)])
    prefix = f"{shared_folder(spark)}/{name}-{hashlib.sha256(state.encode()).hexdigest()[:32]}"
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{prefix}-*/_SUCCESS")
    complete = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    path = str(complete[0].getPath().getParent()) if complete else f"{prefix}-{uuid.uuid4().hex}"
    if not complete:
        build().write.parquet(path)
    return spark.read.parquet(path)
