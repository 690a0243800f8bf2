"""Downloaded repository records: '!key = value' text documents per accession.

Records arrive as JSON lines ``{"acc_no": ..., "api_response": ...}``.  The
response text is split into ordered key/value pairs with native regular
expressions; contacts are picked from the pair arrays inside each row, so
nothing here shuffles except the per-key statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.identifiers import trim_unicode

RECORD_SCHEMA = "acc_no string, api_response string, _corrupt_record string"

# One '!key = value' pair: the key is the shortest run of characters other
# than CR and LF that is followed by ' = '; the value runs to the end of the
# line, CR and LF excluded.
PAIR_PATTERN = r"!([^\r\n]*?) = ([^\r\n]*)"

# Contact fields picked from a record; a key matches when it contains the
# field name.
CONTACT_FIELDS = [
    "contact_institute", "contact_department", "contact_laboratory",
    "contact_city", "contact_state", "contact_country",
]


def parse_record_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split JSON lines into parsed records and rejects.

    ``lines`` holds ``file_name``, ``line_no`` and ``line``.  Records are
    the lines that parse as a JSON object: ``acc_no``, ``api_response``,
    ``file_name``, ``line_no``.  Rejects keep ``file_name``, ``line_no`` and
    the text as ``line``.
    """
    parsed = lines.select(
        "file_name", "line_no", "line",
        F.from_json("line", RECORD_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}).alias("j"),
        F.json_object_keys("line").isNotNull().alias("__is_object"))
    # More text after the object would be dropped by the parser.  Inside brackets and inside braces it is an error or a
    # second element; only one of the two can be closed too early.
    element = F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"":'), "line", F.lit("}")))) == 1
    alone = F.coalesce(element & value, F.lit(False))
    ok = alone & F.col("__is_object") & F.col("j").isNotNull() & F.col("j._corrupt_record").isNull()
    records = parsed.filter(ok).select(
        F.col("j.acc_no").alias("acc_no"), F.col("j.api_response").alias("api_response"),
        "file_name", "line_no")
    rejects = parsed.filter(~ok).select("file_name", "line_no", "line")
    return records, rejects


def record_pairs(records: DataFrame) -> DataFrame:
    """Add ``pairs``: the ordered array of (key, value) structs of each record."""
    keys = F.regexp_extract_all(F.col("api_response"), F.lit(PAIR_PATTERN), 1)
    values = F.regexp_extract_all(F.col("api_response"), F.lit(PAIR_PATTERN), 2)
    pairs = F.arrays_zip(keys.alias("key"), values.alias("value"))
    return records.withColumn("pairs", F.coalesce(pairs, F.array().cast("array<struct<key:string,value:string>>")))


def record_fields(records: DataFrame) -> DataFrame:
    """One row per pair: acc, file_name, line_no, pos, key, value.

    A record without pairs yields one row with null pos, key and value.
    """
    return (record_pairs(records)
            .select(F.col("acc_no").alias("acc"), "file_name", "line_no",
                    F.posexplode_outer("pairs").alias("pos", "p"))
            .select("acc", "file_name", "line_no", F.col("pos").cast("bigint").alias("pos"),
                    F.col("p.key").alias("key"), F.col("p.value").alias("value")))


def _last_value(pairs: Column, name: str) -> Column:
    hits = F.filter(pairs, lambda p: p["key"].contains(name))
    return F.try_element_at(hits, F.lit(-1))["value"]


def record_contacts(records: DataFrame) -> DataFrame:
    """Six contact columns per record: the value of the last key containing each name."""
    with_pairs = record_pairs(records)
    return with_pairs.select(F.col("acc_no").alias("acc"),
                             *[_last_value(F.col("pairs"), f).alias(f) for f in CONTACT_FIELDS])


def qualified_contacts(records: DataFrame) -> DataFrame:
    """Contact fields under their full keys, one row per record and key; the last pair of a key counts.

    The full key tells series, sample and other kinds of records apart.  A
    record without contact fields gives one row with null key and value.
    """
    hits = F.filter("pairs", lambda p: p["key"].rlike("|".join(CONTACT_FIELDS)))
    keys = F.array_distinct(F.transform("__hits", lambda p: p["key"]))
    last = F.transform(keys, lambda k: F.struct(k.alias("key"), F.try_element_at(
        F.filter("__hits", lambda p: p["key"] == k), F.lit(-1))["value"].alias("value")))
    return (record_pairs(records).withColumn("__hits", hits)
            .select(F.col("acc_no").alias("acc"), F.substring("acc_no", 1, 3).alias("acc_prefix"),
                    "file_name", "line_no", F.explode_outer(last).alias("c"))
            .select("acc", "acc_prefix", "file_name", "line_no", "c.key", "c.value"))


def record_field_counts(fields: DataFrame) -> DataFrame:
    """Occurrences of each key in each record."""
    return (fields.filter(F.col("key").isNotNull())
            .groupBy("acc", "file_name", "line_no", "key").agg(F.count(F.lit(1)).alias("n")))


def record_field_stats(counts: DataFrame, records: DataFrame) -> DataFrame:
    """Per key: mean occurrences, share of records holding it, maximum occurrences.

    The denominator counts every record, including those with no pairs, so
    an absent key counts as 0.
    """
    total = records.agg(F.count(F.lit(1)).alias("__n"))
    per_key = counts.groupBy("key").agg(F.sum("n").alias("__sum"), F.count(F.lit(1)).alias("__present"),
                                        F.max("n").alias("max_count"))
    return per_key.crossJoin(total).select(
        "key",
        (F.col("__sum") / F.col("__n")).alias("mean_count"),
        (F.col("__present") / F.col("__n")).alias("share_present"),
        "max_count")


def pending_accessions(mentions: DataFrame, records: DataFrame, repository: str = "geo") -> DataFrame:
    """Distinct upper-cased accessions of one repository with no downloaded record."""
    wanted = (mentions.filter(F.col("repository_europepmc") == repository)
              .select(F.upper("accession_number").alias("accession"))
              .filter(F.col("accession").isNotNull()).distinct())
    known = records.select(F.upper("acc_no").alias("accession")).filter(F.col("accession").isNotNull())
    return wanted.join(known, on="accession", how="left_anti")


def record_batches_union(records: DataFrame) -> DataFrame:
    """One row per distinct (acc_no, api_response) across re-downloaded batches."""
    return records.select("acc_no", "api_response").distinct()


def distinct_affiliations(contacts: DataFrame) -> DataFrame:
    """Distinct (institute, city, state, country) with a non-null institute."""
    return (contacts.filter(F.col("contact_institute").isNotNull())
            .select("contact_institute", "contact_city", "contact_state", "contact_country")
            .distinct())


def affiliation_queries(affiliations: DataFrame) -> DataFrame:
    """Add the organisation match text ``q``.

    The trimmed institute (kept even when blank), then ', ' and each of city,
    state and country whose trimmed value is non-empty.
    """
    def part(c: str) -> Column:
        return F.nullif(trim_unicode(F.coalesce(F.col(c), F.lit(""))), F.lit(""))

    institute = trim_unicode(F.coalesce(F.col("contact_institute"), F.lit("")))
    q = F.concat_ws(", ", institute, part("contact_city"), part("contact_state"), part("contact_country"))
    return affiliations.withColumn("q", q)


def first_candidate(candidates: DataFrame) -> DataFrame:
    """Fields of the first stored organisation candidate per match text; no threshold."""
    first = F.get(F.col("items"), 0)
    return candidates.select(
        "idx", "q",
        first["organization"]["id"].alias("first_result_ror_id"),
        F.get(first["organization"]["names"], 0)["value"].alias("first_result_name"),
        first["chosen"].alias("first_result_chosen"),
        first["score"].alias("first_result_score"),
        first["substring"].alias("first_result_substring"))


def reconcile_affiliations(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Attach the first candidate to each affiliation by exact match text."""
    return queries.join(candidates.drop("idx"), on="q", how="left")
