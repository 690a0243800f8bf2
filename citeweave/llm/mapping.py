"""Add columns computed from one column of a table, such as whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_texts(documents: DataFrame, compute: Callable[[pa.Array], list], added: str) -> DataFrame:
    """``map_column`` over the column ``text``."""
    return map_column(documents, "text", compute, added)


def map_column(table: DataFrame, source: str, compute: Callable[[pa.Array], list], added: str) -> DataFrame:
    """``table`` with the columns ``added`` (a DDL list), which ``compute`` derives from the column ``source``.

    Every row and every other column stays as it is, so nothing is shuffled.
    A column of the input that has the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    names = {name.lower() for name in new.names}
    kept = table.select(*[table[f"`{c}`"] for c in table.columns if c.lower() not in names])
    schema = StructType(kept.schema.fields + new.fields)
    place = kept.columns.index(source)

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, compute(batch.column(place)))],
                                                 names=schema.names)

    return kept.mapInArrow(add_columns, schema)
