"""Identifier column expressions: DOI canonical form and short ids.

Every function here returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A DOI inside free text: '10.', one or more Unicode decimal digits, '/', then
# a run of characters that are not Unicode space separators, tab to carriage
# return, U+001C-U+001F or U+0085.  Written so that Java's regex engine and
# RE2 agree (neither treats \d or \s as Unicode-aware).
DOI_PATTERN = r"10\.\p{Nd}+/[^\p{Z}\t-\r\x1c-\x1f\x85]+"

# Characters of the Unicode categories "other" (C), "mark" (M) and
# "separator" (Z), removed from a matched DOI.
INVISIBLE_PATTERN = r"[\p{C}\p{M}\p{Z}]"

# The only dash that is folded to '-' (HYPHEN, U+2010).
HYPHEN = "‐"

# Unicode white space, including CR, for trimming free text.
UNICODE_SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_doi(c: str | Column) -> Column:
    """Canonical DOI of a text value, or null when it holds no DOI.

    In order: null or empty is not a DOI; lower-case; U+2010 becomes '-';
    take the first match of ``DOI_PATTERN`` anywhere in the text; delete
    characters of categories C, M and Z; cut at the first '#'; delete '"';
    delete one trailing '.' or ','.  There is no URL-decoding and no Unicode
    normalisation, and the result is not idempotent ('10.1/a..' gives
    '10.1/a.'), so apply it exactly once.
    """
    raw = _col(c)
    lowered = F.translate(F.lower(raw), HYPHEN, "-")
    matched = F.regexp_extract(lowered, DOI_PATTERN, 0)
    visible = F.regexp_replace(matched, INVISIBLE_PATTERN, "")
    before_hash = F.substring_index(visible, "#", 1)
    unquoted = F.replace(before_hash, F.lit('"'), F.lit(""))
    trimmed = F.regexp_replace(unquoted, r"[.,]\z", "")
    return F.when(raw.isNull() | (raw == "") | (matched == ""), F.lit(None).cast("string")).otherwise(trimmed)


def required_doi(c: str | Column) -> Column:
    """``clean_doi`` that fails the job, showing the value, where there is no DOI."""
    shown = F.concat(F.lit("not a DOI: "), F.coalesce(F.to_json(F.struct(_col(c).alias("value"))), F.lit("null")))
    return F.coalesce(clean_doi(c), F.raise_error(shown))


def json_text(c: Column, key: str) -> Column:
    """The value of ``key`` in the text of a JSON object; null if it is missing, empty or no text."""
    value = F.try_variant_get(F.try_parse_json(c), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.nullif(F.try_variant_get(value, "$", "string"), F.lit("")))


def last_segment(c: str | Column, sep: str = "/") -> Column:
    """Text after the last ``sep`` (the whole value when there is none)."""
    return F.substring_index(_col(c), sep, -1)


def strip_doi_url(c: str | Column) -> Column:
    """Remove a leading 'https://doi.org/' and nothing else; case is kept."""
    col = _col(c)
    prefix = "https://doi.org/"
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def trim_unicode(c: str | Column) -> Column:
    """Trim Unicode white space (including CR) from both ends."""
    return F.regexp_replace(_col(c), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def null_if_token(c: str | Column, tokens: list[str]) -> Column:
    """Null when the value equals one of ``tokens`` exactly."""
    col = _col(c)
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)
