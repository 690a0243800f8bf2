"""Keyed deduplication and primary-key checks.

"First row per key" is computed as an aggregate (``min`` of a struct whose
leading fields are the ordering columns) rather than a ``row_number`` window.
An aggregate is combined map-side before the shuffle, so a key that holds a
third of all rows is reduced to one row per task before it moves; a window
would ship every row of that key to a single task and sort it there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OrderSpec = str | tuple[str, str]  # column, or (column, "asc"|"desc")


class DuplicateKeyError(ValueError):
    """Raised when a column set that must be a key holds repeated values."""


def _order_fields(order_by: Sequence[OrderSpec], nulls_last: bool) -> list:
    fields = []
    for i, spec in enumerate(order_by):
        name, direction = (spec, "asc") if isinstance(spec, str) else spec
        col = F.col(name)
        if direction == "desc":
            raise ValueError("keep_first orders ascending; use keep_last for descending order")
        if nulls_last:
            fields.append(col.isNull().alias(f"__o{i}_null"))
        fields.append(col.alias(f"__o{i}"))
    return fields


def _keep(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderSpec],
          nulls_last: bool, pick) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    struct_fields = _order_fields(order_by, nulls_last) + [F.col(c).alias(c) for c in others]
    best = pick(F.struct(*struct_fields)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in others]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderSpec] = (),
               nulls_last: bool = True) -> DataFrame:
    """One whole row per key: the first by ``order_by``, then by the other columns.

    Null keys form one group, as in SQL ``GROUP BY``.  The order is total
    (every non-key column breaks ties), so the result does not depend on
    partitioning or on the order rows arrive in.
    """
    return _keep(df, keys, order_by, nulls_last, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderSpec] = ()) -> DataFrame:
    """One whole row per key: the last by ``order_by`` (nulls count as smallest)."""
    return _keep(df, keys, order_by, False, F.max)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in two or more rows, with their count ``n``.

    Null keys form one group.  An empty result means the key holds.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Fail when ``keys`` repeat; reports at most five offending keys."""
    sample = duplicate_keys(df, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise DuplicateKeyError(f"{what}: repeated key {list(keys)}: {shown}")
