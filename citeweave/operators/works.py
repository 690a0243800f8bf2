"""Bibliographic work records: flattening, deduplication, institutions and cohorts.

Set-valued columns (institutions, ROR ids, lineage, funders) are built with
higher-order array functions inside each row, so they cost no shuffle.  The
only per-element lookup (lineage id to ROR id) runs once per distinct array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.identifiers import clean_doi, last_segment, strip_doi_url
from citeweave.operators.dedup import keep_first, keep_last
from citeweave.operators.skew import spread_left_join


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


FLAT_WORK_COLUMNS = [
    "openalex_id", "doi", "pmid", "pmcid", "publication_date", "is_oa", "oa_url",
    "type", "type_crossref", "cited_by_count", "file_name",
]


def parse_date(c: str | Column) -> Column:
    """Date of 'yyyy-MM-dd' text; null when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.try_to_timestamp(col, F.lit("yyyy-MM-dd")))


def _flat_work_columns() -> list[Column]:
    return [
        last_segment("id").alias("openalex_id"),
        strip_doi_url("doi").alias("doi"),
        last_segment("ids.pmid").alias("pmid"),
        last_segment("ids.pmcid").alias("pmcid"),
        parse_date("publication_date").alias("publication_date"),
        F.col("open_access.is_oa").alias("is_oa"),
        F.col("open_access.oa_url").alias("oa_url"),
        F.col("type"), F.col("type_crossref"), F.col("cited_by_count"), F.col("file_name"),
    ]


def flatten_works(raw: DataFrame) -> DataFrame:
    """One typed row per work record with short identifiers."""
    return raw.select(*_flat_work_columns())


def _all_institutions(authorships: str = "authorships") -> Column:
    with_insts = F.filter(F.col(authorships), lambda a: a["institutions"].isNotNull())
    return F.flatten(F.transform(with_insts, lambda a: a["institutions"]))


def institution_set_columns(authorships: str = "authorships") -> dict[str, Column]:
    """Sorted distinct institution ids, ROR ids and lineage ids over all authorships."""
    insts = F.filter(_all_institutions(authorships), lambda i: i.isNotNull())
    ids = F.filter(F.transform(insts, lambda i: i["id"]), lambda x: x.isNotNull())
    rors = F.filter(F.transform(insts, lambda i: i["ror"]),
                    lambda x: x.isNotNull() & (x != ""))
    with_lineage = F.filter(insts, lambda i: i["lineage"].isNotNull())
    lineage = F.flatten(F.transform(with_lineage, lambda i: i["lineage"]))

    def as_set(arr: Column) -> Column:
        return F.coalesce(F.sort_array(F.array_distinct(arr)), empty_strings())

    return {"institutions": as_set(ids), "institutions_ror": as_set(rors), "lineage": as_set(lineage)}


def funder_set_column(grants: str = "grants") -> Column:
    """Sorted distinct funder names; a nameless grant adds one null (sorted first)."""
    names = F.transform(F.col(grants), lambda g: g["funder_display_name"])
    return F.coalesce(F.sort_array(F.array_distinct(names)), empty_strings())


def primary_topic_columns(topics: str = "topics") -> dict[str, Column]:
    """Display names of the first topic by position and of its subfield, field, domain."""
    first = F.get(F.col(topics), 0)
    return {
        "primary_topic": first["display_name"],
        "topic_subfield": first["subfield"]["display_name"],
        "topic_field": first["field"]["display_name"],
        "topic_domain": first["domain"]["display_name"],
    }


def work_institutions(raw: DataFrame) -> DataFrame:
    """Per record: openalex_id, file_name and the three institution sets."""
    return raw.select(last_segment("id").alias("openalex_id"), "file_name",
                      *[c.alias(n) for n, c in institution_set_columns().items()])


def work_funders(raw: DataFrame) -> DataFrame:
    """Per record: openalex_id, file_name and the funder name set."""
    return raw.select(last_segment("id").alias("openalex_id"), "file_name",
                      funder_set_column().alias("funders"))


def work_primary_topic(raw: DataFrame) -> DataFrame:
    """Per record: openalex_id, file_name and primary topic names."""
    return raw.select(last_segment("id").alias("openalex_id"), "file_name",
                      *[c.alias(n) for n, c in primary_topic_columns().items()])


def detail_columns() -> dict[str, Column]:
    """What a record's nested fields tell: institution sets, funders, primary topic and datasets."""
    return {**institution_set_columns(), "funders": funder_set_column(), **primary_topic_columns(),
            "datasets": F.coalesce(F.col("datasets"), empty_strings())}


def enriched_works(raw: DataFrame) -> DataFrame:
    """Flat work rows plus all details."""
    return raw.select(*_flat_work_columns(), *[c.alias(n) for n, c in detail_columns().items()])


def dedup_works(works: DataFrame) -> DataFrame:
    """One row per work: the first by file name per id, then the first per DOI.

    Per ``openalex_id`` the row with the smallest ``file_name`` is kept (ties:
    the remaining columns).  Then, among rows with a DOI, the row with the
    smallest (file_name, openalex_id) is kept per DOI; rows without a DOI are
    all kept.  DOIs compare exactly.
    """
    ordered = ["file_name"] + [c for c in FLAT_WORK_COLUMNS if c not in ("openalex_id", "file_name")]
    per_id = keep_first(works, ["openalex_id"], ordered)
    with_doi = keep_first(per_id.filter(F.col("doi").isNotNull()), ["doi"], ["file_name", "openalex_id"])
    return with_doi.unionByName(per_id.filter(F.col("doi").isNull()))


def deduplicated_works(raw: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """``dedup_works`` in two steps: choose the records by their plain columns, then fetch the ``details`` of those.

    ``raw`` must carry its storage order in ``__file`` and ``__row``, which
    also decides between records that agree in all plain columns.  Nested
    fields that no detail needs are never read, and the others are not
    dragged through the choice.
    """
    place = ["__file", "__row"]
    chosen = dedup_works(raw.select(*_flat_work_columns(), *place))
    if details:
        columns = detail_columns()
        chosen = chosen.join(raw.select(*place, *[columns[name].alias(name) for name in details]), on=place)
    return chosen.select(*FLAT_WORK_COLUMNS, *details)


def institution_ror_map(institutions: DataFrame) -> DataFrame:
    """Short institution id to short ROR id; the row stored last wins.

    ``institutions`` must carry its storage order in ``__file`` and ``__row``.
    A null or empty ROR gives null.
    """
    short = institutions.select(
        last_segment("id").alias("openalex_id"),
        F.when(F.col("ror").isNull() | (F.col("ror") == ""), F.lit(None).cast("string"))
         .otherwise(F.nullif(last_segment("ror"), F.lit(""))).alias("ror_id"),
        "__file", "__row")
    return keep_last(short, ["openalex_id"], ["__file", "__row"]).select("openalex_id", "ror_id")


def map_lineage_to_ror(works: DataFrame, ror_map: DataFrame,
                       keys: Sequence[str] = ("openalex_id", "file_name")) -> DataFrame:
    """Add ``lineage_ror``: element i is the ROR id of ``lineage[i]``, null if unknown.

    Most works share their lineage with many others.  So each distinct array
    gets a short code, is looked up once, element by element, and its result
    goes back to the works by code; a work never meets its own elements.
    """
    coded = works.select(*keys, "lineage", F.when(F.size("lineage") > 0, F.unhex(F.sha2(F.to_json("lineage"), 256))).alias("__code"))
    arrays = coded.filter(F.col("__code").isNotNull()).groupBy("__code").agg(F.first("lineage").alias("lineage"))
    lookup = ror_map.select(F.col("openalex_id").alias("__short"), F.col("ror_id").alias("ror"))
    elements = (arrays.select("__code", F.posexplode("lineage").alias("pos", "id"))
                .join(lookup, last_segment("id") == F.col("__short"), "left"))
    resolved = elements.groupBy("__code").agg(F.sort_array(F.collect_list(F.struct("pos", "ror"))).alias("found"))
    return spread_left_join(coded, resolved, "__code").select(
        *keys, "lineage", F.coalesce(F.transform("found", lambda e: e["ror"]), empty_strings()).alias("lineage_ror"))


def affiliation_flag(label: str) -> str:
    return f"affil_{label}"


def flag_affiliations(works: DataFrame, institutions: Mapping[str, str],
                      lineage: str = "lineage") -> DataFrame:
    """One boolean ``affil_<label>`` per institution: its URL is in the lineage set."""
    return works.withColumns({
        affiliation_flag(label): F.coalesce(F.array_contains(F.col(lineage), url), F.lit(False))
        for label, url in institutions.items()})


def label_rows(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One row per (input row, label whose ``affil_<label>`` flag is true), as ``label``."""
    tagged = F.array(*[F.when(F.col(affiliation_flag(lb)), F.lit(lb)) for lb in labels])
    return df.withColumn("label", F.explode(F.filter(tagged, lambda x: x.isNotNull())))


def works_per_year(works: DataFrame, institutions: Mapping[str, str]) -> DataFrame:
    """Works per (label, publication year) for each institution; null years dropped."""
    flagged = flag_affiliations(works.filter(F.col("publication_date").isNotNull()), institutions)
    rows = label_rows(flagged.select(F.year("publication_date").alias("year"),
                                     *[affiliation_flag(lb) for lb in institutions]), list(institutions))
    return rows.groupBy("label", "year").agg(F.count(F.lit(1)).alias("n"))


def leading_institutions(works: DataFrame, k: int = 2) -> dict[str, str]:
    """The ``k`` institution URLs present in the most lineage sets, keyed by label.

    Labels are the lower-cased short ids.  Only ``k`` rows reach the driver.
    """
    counts = (works.select(F.explode("lineage").alias("url"))
              .groupBy("url").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("url")).limit(k).collect())
    return {r["url"].rstrip("/").rsplit("/", 1)[-1].lower(): r["url"] for r in counts}


def filter_snapshot(raw: DataFrame, lineage_any: Sequence[str],
                    years: tuple[int, int] | None = None) -> DataFrame:
    """Raw work records whose lineage set meets ``lineage_any`` and whose year is in range."""
    lineage = institution_set_columns()["lineage"]
    cond = F.arrays_overlap(lineage, F.array(*[F.lit(u) for u in lineage_any]))
    if years is not None:
        year = F.year(parse_date("publication_date"))
        cond = cond & year.isNotNull() & year.between(years[0], years[1])
    return raw.filter(F.coalesce(cond, F.lit(False)))


HARVESTED_WORK_FIELDS = [
    "id", "doi", "ids", "publication_date", "type", "type_crossref", "open_access",
    "authorships", "grants", "datasets", "cited_by_count", "topics",
]


def entities_by_dois(raw: DataFrame, dois: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Work records whose clean DOI is in ``dois`` (column ``DOI``), and the DOIs found."""
    wanted = dois.select(F.col("DOI").alias("doi_clean")).filter(F.col("doi_clean").isNotNull()).distinct()
    keyed = raw.withColumn("doi_clean", clean_doi("doi"))
    found_rows = keyed.join(wanted, on="doi_clean", how="left_semi")
    found = found_rows.select("doi_clean").distinct()
    return found_rows, found


def entities_by_ids(raw: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All records of the works in ``ids`` (column ``openalex_id``, as URL or short id), and the ids found."""
    wanted = ids.select(last_segment("openalex_id").alias("__id")).filter(F.col("__id").isNotNull()).distinct()
    found_rows = raw.withColumn("__id", last_segment("id")).join(wanted, on="__id", how="left_semi")
    return found_rows.drop("__id"), found_rows.select(F.col("__id").alias("openalex_id")).distinct()


INSTITUTION_FIELDS = ["id", "ror", "display_name", "country_code", "type", "lineage"]


def institution_groups(institutions: DataFrame, urls: Sequence[str] | None = None,
                       fields: Sequence[str] = INSTITUTION_FIELDS) -> DataFrame:
    """``group_id`` and the chosen fields of each institution in each group; a group is a URL and all that have it in their lineage.

    ``urls`` chooses groups; by default there is one for every URL of a lineage.
    """
    groups = institutions.select(F.explode(F.array_distinct("lineage")).alias("group_id"), *fields).filter("group_id IS NOT NULL")
    return groups if urls is None else groups.filter(F.col("group_id").isin(list(urls)))
