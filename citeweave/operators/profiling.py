"""Metadata completeness and field-type profiles of corpus records.

A value is *missing* when it is present but falsy: null, "", [], {}, zero or
false.  ``"0"`` and ``{"title": null}`` are not missing.  Two entry points:

* ``completeness_of_columns`` works on a typed table, one aggregate pass;
  there every key is present, so null counts as missing.
* ``record_variants`` + ``completeness_of_records`` / ``field_type_profile``
  work on raw JSON records held as variants, where an absent key is told
  apart from a null one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, NumericType, StringType


def _missing_column(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    cond = col.isNull()
    if isinstance(dtype, StringType):
        cond = cond | (col == "")
    elif isinstance(dtype, (ArrayType, MapType)):
        cond = cond | (F.size(col) == 0)
    elif isinstance(dtype, BooleanType):
        cond = cond | ~col
    elif isinstance(dtype, NumericType):
        cond = cond | (col == 0)
    return F.coalesce(cond, F.lit(True))


def percent_text(share: Column) -> Column:
    """A share as text with two decimals and a percent sign, like '25.00%'."""
    return F.format_string("%.2f%%", share * 100)


def completeness_of_columns(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is missing, total rows, share and percent text."""
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__total"),
                  *[F.count_if(_missing_column(df, c)).alias(f"__m{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("field_name"), F.col(f"__m{i}").alias("num_missing"))
                     for i, c in enumerate(names)])
    long = wide.select("__total", F.inline(rows))
    share = F.try_divide(F.col("num_missing").cast("double"), F.col("__total"))
    return long.select("field_name", "num_missing", F.col("__total").alias("total"),
                       share.alias("share_missing"), percent_text(share).alias("pct_missing"))


def record_variants(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Each row as a variant object (null fields kept as JSON null), with its id."""
    as_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(id_col).alias("corpus_id"), F.parse_json(as_json).alias("record"))


def json_array_records(text: DataFrame, id_key: str = "id") -> DataFrame:
    """Records of JSON-array documents (one document per row of ``value``) as variants."""
    records = text.select(F.explode(F.from_json("value", "array<variant>")).alias("record"))
    return records.select(F.variant_get("record", f"$.{id_key}", "string").alias("corpus_id"), "record")


def explode_fields(records: DataFrame) -> DataFrame:
    """One row per (record, top-level key): corpus_id, key, value."""
    return records.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("record").outer())) \
        .select("corpus_id", "key", "value")


def variant_is_missing(v: Column) -> Column:
    """True when a variant value is null, "", [], {}, zero or false."""
    kind = F.schema_of_variant(v)
    text = F.to_json(v)
    return (F.is_variant_null(v) | v.isNull()
            | ((kind == "STRING") & (F.variant_get(v, "$", "string") == ""))
            | (kind.startswith("ARRAY") & (text == "[]"))
            | (kind.startswith("OBJECT") & (text == "{}"))
            | ((kind == "BOOLEAN") & ~F.variant_get(v, "$", "boolean"))
            | ((kind != "STRING") & ~kind.startswith("ARRAY") & ~kind.startswith("OBJECT")
               & (kind != "BOOLEAN") & ~F.is_variant_null(v)
               & (F.try_variant_get(v, "$", "double") == 0)))


def variant_type_name(v: Column) -> Column:
    """JSON type name of a variant value: null, string, boolean, array, object or number."""
    kind = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v) | v.isNull(), "null")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object")
            .otherwise("number"))


def completeness_of_records(records: DataFrame) -> DataFrame:
    """Per top-level key: present-but-missing count, absent count, total, share, percent.

    The total counts every record, including those without the key.
    """
    fields = explode_fields(records)
    per_key = fields.groupBy(F.col("key").alias("field_name")).agg(
        F.count(F.lit(1)).alias("__present"),
        F.count_if(variant_is_missing(F.col("value"))).alias("num_missing"))
    total = records.agg(F.count(F.lit(1)).alias("total"))
    joined = per_key.crossJoin(total)
    share = F.try_divide(F.col("num_missing").cast("double"), F.col("total"))
    return joined.select("field_name", "num_missing", (F.col("total") - F.col("__present")).alias("num_absent"),
                         "total", share.alias("share_missing"), percent_text(share).alias("pct_missing"))


def field_type_profile(records: DataFrame) -> DataFrame:
    """Label every key, and every key one level inside object values, with its type.

    Long form ``(corpus_id, parent, field, type)``: ``parent`` is null for
    top-level keys; ``type`` is the JSON type name, or ``missing`` for a
    falsy value.
    """
    top = explode_fields(records)

    def labelled(df: DataFrame, parent: Column) -> DataFrame:
        label = F.when(variant_is_missing(F.col("value")), "missing").otherwise(variant_type_name(F.col("value")))
        return df.select("corpus_id", parent.alias("parent"), F.col("key").alias("field"), label.alias("type"))

    objects = top.filter(F.schema_of_variant("value").startswith("OBJECT")) \
        .select("corpus_id", F.col("key").alias("__parent"), F.col("value").alias("__obj"))
    inner = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("__obj").outer())) \
        .select("corpus_id", "__parent", "key", "value")
    return labelled(top, F.lit(None).cast("string")).unionByName(labelled(inner, F.col("__parent")))
