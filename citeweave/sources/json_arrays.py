"""Cut large JSON-array files into records, several tasks to a file.

Spark's JSON reader gives a file that is one array to a single task.  Its text
reader splits a file after any character, so here it splits after ``}``, and
the records are put together in three steps:

1. each split counts its quotes and braces, once as if it began outside a
   string and once as if it began inside one;
2. running sums over the splits of a file tell how each split really begins;
3. each split then cuts out the records that lie in it whole.  The parts of
   those that cross from one split to the next, at most two parts a split, are
   joined by file and place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"\\.", re.DOTALL)
_END = re.compile(r"\s*(\[\s*)?\]\s*")


def _braces(piece: str, inside: int) -> tuple[int, int]:
    """(opening braces outside strings, whether the piece ends inside a string), given whether it begins inside one."""
    if "\\" in piece:
        piece = _ESCAPED.sub("", piece)
    parts = piece.split('"')
    return sum(part.count("{") for part in parts[inside::2]), (inside + len(parts) - 1) % 2


def _split_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether its quotes are odd in number, its change of depth for both beginnings, and whether it ends the array."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"path": now[0], "block": now[1], "odd": inside[0], "deeper": depth[0],
                                            "deeper_inside": depth[1], "ends": _END.fullmatch(piece) is not None}])

    now, inside, depth, piece = None, [0, 1], [0, 0], ""
    for batch in batches:
        for path, block, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (path, block) != now:
                if now:
                    yield row()
                now, inside, depth = (path, block), [0, 1], [0, 0]
            piece = value
            for begin in (0, 1):
                opened, inside[begin] = _braces(piece, inside[begin])
                depth[begin] += opened - (not inside[begin])
    if now:
        yield row()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and parts of those that cross a split's edge; ``begins`` is null for whole records."""
    def start(text: str) -> str:
        text = text.lstrip(" \t\r\n,[\ufeff")
        if not text.startswith("{"):
            raise ValueError(f"not an array of JSON objects: {now[0]} holds {text[:80]!r} between two records")
        return text

    now, inside, depth, parts, begins = None, 0, 0, [], True
    for batch in batches:
        found = []
        for path, block, value, begin, level in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (path, block) != now:
                if parts:
                    text = "".join(parts)
                    found.append((*now, begins, start(text) if begins else text))
                now, inside, depth, parts, begins = (path, block), begin, level, [], not level
            opened, inside = _braces(value, inside)
            depth += opened
            if not depth and not inside and _END.fullmatch(value):
                continue  # what follows the last record
            parts += (value, "}")
            depth -= not inside
            if not depth and not inside:
                text = "".join(parts)
                found.append((*now, None, start(text)) if begins else (*now, False, text))
                parts, begins = [], True
        yield _rows(found)
    if parts:
        text = "".join(parts)
        yield _rows([(*now, begins, start(text) if begins else text)])


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        columns, (pa.string(), pa.int64(), pa.bool_(), pa.string()), strict=True)], names=["path", "block", "begins", "value"])


def array_records(pieces: DataFrame) -> DataFrame:
    """The text of every record (column ``value``), from (path, block, value) rows in the order of the files.

    ``pieces`` holds the files' text cut after each ``}``, as Spark's text
    reader gives it with that line separator.  A file whose array is not closed
    fails the read.
    """
    totals = pieces.mapInArrow(_split_totals, "path string, block long, odd long, deeper long, deeper_inside long, ends boolean")
    in_order = Window.partitionBy("path").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begun = totals.withColumn("inside", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2).cast("int"))
    deeper = F.when(F.col("inside") == 1, F.col("deeper_inside")).otherwise(F.col("deeper"))
    cut_off = F.lead("block").over(in_order).isNull() & ~F.col("ends")
    begun = begun.select("path", "block", "inside", F.when(cut_off, F.raise_error(F.concat(F.lit("JSON array without an end in "), "path")))
                         .otherwise(F.coalesce(F.sum(deeper).over(before), F.lit(0))).alias("depth"))
    # One short row for each split of the large files, about a millionth of their size.  A broadcast keeps the pieces in order.
    known = pieces.join(F.broadcast(begun), ["path", "block"]).select("path", "block", "value", "inside", "depth")
    found = known.mapInArrow(_cut, "path string, block long, begins boolean, value string")
    crossing = found.where("begins is not null").withColumn(
        "record", F.sum(F.col("begins").cast("int")).over(Window.partitionBy("path").orderBy("block", "begins")))
    joined = crossing.groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("block", "value"))).alias("parts"))
    return found.where("begins is null").select("value").union(joined.select(F.array_join("parts.value", "").alias("value")))
