"""Dataset metadata from stored DOI-registry answers and the repository subject sheet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.identifiers import trim_unicode
from citeweave.operators.dedup import assert_unique

# Body of an answer from the first registry (DataCite-style JSON).
DATACITE_BODY_SCHEMA = (
    "data struct<attributes:struct<publisher:string,prefix:string,suffix:string,"
    "creators:array<struct<affiliation:array<string>>>,titles:array<struct<title:string>>,"
    "subjects:array<struct<subject:string>>,fundingReferences:array<string>>>"
)

# Body of an answer from the second registry (Crossref-style JSON).
CROSSREF_BODY_SCHEMA = (
    "message struct<publisher:string,title:array<string>,subject:array<string>,"
    "funding:array<string>,author:array<struct<affiliation:array<string>>>>"
)

METADATA_COLUMNS = ["doi", "repository", "has_affiliation_data", "title", "subjects",
                    "funders", "prefix", "suffix"]

# Abbreviations in the curated subject sheet that differ from the repository
# names used by the mention files.
REPOSITORY_ALIASES = {
    "dbsnp": "refsnp",
    "ena.embl": "gen",
    "GO": "go",
    "insdc.gca": "gca",
    "pride": "pxd",
    "ega.dataset": "ega",
    "biomodels.db": "biomodels",
}


def _empty() -> Column:
    return F.array().cast("array<string>")


def _any_affiliation(people: Column) -> Column:
    return F.coalesce(F.exists(people, lambda p: F.coalesce(F.size(p["affiliation"]) > 0, F.lit(False))),
                      F.lit(False))


def _first_or_empty(arr: Column) -> Column:
    return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, F.get(arr, 0)).otherwise(F.lit(""))


def datacite_metadata(responses: DataFrame, registry: str = "datacite") -> DataFrame:
    """Metadata rows from successful answers of the first registry."""
    ok = responses.filter((F.col("registry") == registry) & (F.col("status") == 200))
    a = F.from_json("body", DATACITE_BODY_SCHEMA)["data"]["attributes"]
    titles = F.transform(a["titles"], lambda t: t["title"])
    return ok.select(
        "doi",
        a["publisher"].alias("repository"),
        _any_affiliation(a["creators"]).alias("has_affiliation_data"),
        _first_or_empty(titles).alias("title"),
        F.coalesce(F.transform(a["subjects"], lambda s: s["subject"]), _empty()).alias("subjects"),
        F.coalesce(a["fundingReferences"], _empty()).alias("funders"),
        a["prefix"].alias("prefix"),
        a["suffix"].alias("suffix"))


def crossref_metadata(responses: DataFrame, registry: str = "crossref") -> DataFrame:
    """The same metadata from successful answers of the second registry.

    Prefix and suffix come from the DOI split at its first '/'.
    """
    ok = responses.filter((F.col("registry") == registry) & (F.col("status") == 200))
    m = F.from_json("body", CROSSREF_BODY_SCHEMA)["message"]
    parts = F.split(F.col("doi"), "/", 2)
    return ok.select(
        "doi",
        m["publisher"].alias("repository"),
        _any_affiliation(m["author"]).alias("has_affiliation_data"),
        _first_or_empty(m["title"]).alias("title"),
        F.coalesce(m["subject"], _empty()).alias("subjects"),
        F.coalesce(m["funding"], _empty()).alias("funders"),
        F.get(parts, 0).alias("prefix"),
        F.get(parts, 1).alias("suffix"))


def resolve_doi_metadata(responses: DataFrame) -> DataFrame:
    """First-registry rows, plus second-registry rows where the first answered 404."""
    first = datacite_metadata(responses)
    missing = (responses.filter((F.col("registry") == "datacite") & (F.col("status") == 404))
               .select("doi").distinct())
    second = crossref_metadata(responses).join(missing, on="doi", how="left_semi")
    return first.unionByName(second).select(*METADATA_COLUMNS)


def registry_affiliations(responses: DataFrame) -> DataFrame:
    """(doi, affiliation) of every creator or author in the answers that ``resolve_doi_metadata`` uses, as text or JSON text."""
    answered = responses.filter("status = 200")
    missing = responses.filter("registry = 'datacite' AND status = 404").select("doi").distinct()

    def named(answers: DataFrame, schema: str, people: str) -> DataFrame:
        found = F.from_json("body", schema).getField(people.split(".")[0])
        for part in people.split(".")[1:]:
            found = found.getField(part)
        return answers.select("doi", F.explode(found).alias("person")).select("doi", F.explode("person.affiliation").alias("affiliation"))

    first = named(answered.filter("registry = 'datacite'"), DATACITE_BODY_SCHEMA, "data.attributes.creators")
    second = named(answered.filter("registry = 'crossref'").join(missing, on="doi", how="left_semi"), CROSSREF_BODY_SCHEMA, "message.author")
    return first.union(second)


def repository_subjects(sheet: DataFrame, aliases: Mapping[str, str] = REPOSITORY_ALIASES,
                        check_unique: bool = True) -> DataFrame:
    """Subject list per repository abbreviation from the curated sheet.

    Rows lacking title, abbreviation or mapping are dropped, abbreviations are
    trimmed, rows marked 'omit from v2' are dropped, aliases are applied to
    whole abbreviations, and the mapping is split on '; '.  The job fails when
    an abbreviation repeats.
    """
    rows = (sheet.dropna(subset=["title", "abbreviation", "fos_mapping"])
            .withColumn("abbreviation", trim_unicode("abbreviation"))
            .filter(~F.col("fos_mapping").contains("omit from v2")))
    alias = F.col("abbreviation")
    for old, new in aliases.items():
        alias = F.when(F.col("abbreviation") == old, F.lit(new)).otherwise(alias)
    out = rows.select(alias.alias("abbreviation"), F.split("fos_mapping", "; ").alias("subjects"))
    if check_unique:
        assert_unique(out, ["abbreviation"], "repository subject sheet")
    return out


def parse_list_column(df: DataFrame, col: str) -> DataFrame:
    """Restore a list column that a CSV export turned into text; bad text gives null."""
    return df.withColumn(col, F.from_json(F.col(col), "array<string>", {"allowSingleQuotes": "true"}))
