"""Scholarly-graph reconciliation: which dataset edges does the corpus hold?

Vertices are graph entities (publications, datasets, ...) with persistent
identifiers; edges are typed relations between them.  The jobs reduce the
edge list to citation-like edges touching a dataset, count edge types per
directed entity pair, expand pairs to DOI pairs and flag those the citation
corpus asserts.  Edges learn all they need of their ends first; every later
step is an aggregate or an equi-join over those described edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.dedup import keep_first

# Archives that hold no entity records of interest (names start with these).
EXCLUDED_ARCHIVE_PREFIXES = [
    "communities_infrastructures", "datasource", "organization", "project", "relation",
]

# Citation-like relation types kept when extracting edges: three forward
# types and their inverses.
EXTRACTED_RELATION_TYPES = [
    "Cites", "IsCitedBy", "References", "IsReferencedBy", "IsSupplementedBy", "IsSupplementTo",
]

# The relation types that are analysed, one count column each.
ANALYSED_RELATION_TYPES = ["Cites", "IsSupplementedBy", "References"]


def kept_entities(entities: DataFrame,
                  excluded_prefixes: Sequence[str] = EXCLUDED_ARCHIVE_PREFIXES) -> DataFrame:
    """Entities from archives whose names start with none of the excluded prefixes."""
    cond = F.lit(False)
    for prefix in excluded_prefixes:
        cond = cond | F.col("archive").startswith(prefix)
    return entities.filter(~cond)


def entity_types(entities: DataFrame) -> DataFrame:
    """One row per kept entity: id, type, archive and member it came from."""
    return kept_entities(entities).select(
        F.col("id").alias("openaire_id"), F.col("type").alias("openaire_type"),
        F.col("archive").alias("openaire_filename"), F.col("member").alias("tarfile_member"))


def entity_dois(entities: DataFrame) -> DataFrame:
    """One row per pid element whose scheme is exactly 'doi'; values as stored."""
    dois = F.filter(F.col("pid"), lambda p: p["scheme"] == "doi")
    return (kept_entities(entities)
            .select(F.col("id").alias("openaire_id"), F.explode(dois).alias("p"))
            .select("openaire_id", F.col("p.value").alias("doi")))


def ids_of_type(types: DataFrame, entity_type: str = "dataset") -> DataFrame:
    """Distinct ids of one entity type (exact match)."""
    return (types.filter(F.col("openaire_type") == entity_type)
            .select("openaire_id").distinct())


def _flat_edges(relations: DataFrame) -> DataFrame:
    return relations.select(
        "source", "target",
        F.col("relType.name").alias("relType_name"),
        F.col("provenance.provenance").alias("provenance"),
        F.col("provenance.trust").alias("trust"),
        "validated", "archive", "member", "line")


def relations_touching(relations: DataFrame, ids: DataFrame,
                       relation_types: Sequence[str] = EXTRACTED_RELATION_TYPES) -> DataFrame:
    """Edges of the given types whose source or target is one of ``ids``.

    Every input row is kept once (parallel edges stay).  The disjunction is
    evaluated as two left joins against the distinct id list, one per end,
    so each is an equi-join; a single join on ``source = id OR target = id``
    would plan as a nested-loop join.
    """
    keys = ids.select(F.col("openaire_id").alias("__id")).distinct()
    edges = _flat_edges(relations).filter(F.col("relType_name").isin(list(relation_types)))
    at_source = keys.select(F.col("__id").alias("source"), F.lit(True).alias("__at_source"))
    at_target = keys.select(F.col("__id").alias("target"), F.lit(True).alias("__at_target"))
    hit = (edges.join(at_source, on="source", how="left")
           .join(at_target, on="target", how="left")
           .filter(F.col("__at_source").isNotNull() | F.col("__at_target").isNotNull()))
    return hit.select(*edges.columns)


def flatten_relations(edges: DataFrame,
                      relation_types: Sequence[str] = ANALYSED_RELATION_TYPES) -> DataFrame:
    """Analysed edges with ``trust`` as a number (empty or non-numeric is null)."""
    return (edges.filter(F.col("relType_name").isin(list(relation_types)))
            .withColumn("trust", F.col("trust").try_cast("double")))


def relation_provenance(edges: DataFrame) -> DataFrame:
    """Provenance, trust and validated of the first edge per (source, target).

    "First" is the earliest by archive, member, line, then the remaining
    columns; the most trusted edge is not preferred.
    """
    first = keep_first(edges.select("source", "target", "archive", "member", "line",
                                    "relType_name", "provenance", "trust", "validated"),
                       ["source", "target"], ["archive", "member", "line"])
    return first.select("source", "target", "provenance", "trust", "validated")


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of the edges."""
    return (edges.select(F.explode(F.array("source", "target")).alias("openaire_id"))
            .distinct())


def restrict_to_ids(table: DataFrame, ids: DataFrame, key: str = "openaire_id") -> DataFrame:
    """Rows of ``table`` whose ``key`` is in ``ids`` (a semi join)."""
    return table.join(ids.select(F.col("openaire_id").alias(key)), on=key, how="left_semi")


def flag_in_corpus(relation_doi: DataFrame, doi_pairs: DataFrame) -> DataFrame:
    """Mark each DOI pair present in the corpus (exact text comparison)."""
    marks = doi_pairs.select("doi_source", "doi_target").distinct() \
        .withColumn("__in_corpus", F.lit(True))
    flagged = relation_doi.join(marks, on=["doi_source", "doi_target"], how="left")
    return flagged.withColumn("in_corpus", F.coalesce(F.col("__in_corpus"), F.lit(False))) \
        .drop("__in_corpus")


def rollup_in_corpus(pairs: DataFrame, relation_doi: DataFrame) -> DataFrame:
    """An entity pair is in the corpus when any of its DOI pairs is; others are false."""
    hits = (relation_doi.filter(F.col("in_corpus"))
            .select("source", "target").distinct()
            .withColumn("__hit", F.lit(True)))
    joined = pairs.join(hits, on=["source", "target"], how="left")
    return joined.withColumn("in_corpus", F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def relation_type_counts(relation: DataFrame,
                         relation_types: Sequence[str] = ANALYSED_RELATION_TYPES) -> DataFrame:
    """Edges, entity pairs and pairs in the corpus per relation type and endpoint types.

    ``relation`` is the per-pair crosstab; a pair with edges of two types counts for both.
    """
    counts = F.array(*[F.struct(F.lit(t).alias("name"), F.col(t).alias("edges")) for t in relation_types])
    rows = relation.select("source_type", "target_type", "in_corpus",
                           F.explode(F.filter(counts, lambda c: c["edges"] > 0)).alias("c"))
    return rows.groupBy(F.col("c.name").alias("relType_name"), "source_type", "target_type").agg(
        F.sum("c.edges").alias("num_edges"), F.count(F.lit(1)).alias("num_pairs"),
        F.count_if("in_corpus").alias("num_pairs_in_corpus"))


def entity_ends(entities: DataFrame) -> DataFrame:
    """What edges need to know of their ends: (openaire_id, openaire_type, dois) of every kept entity."""
    dois = F.transform(F.filter("pid", lambda p: p["scheme"] == "doi"), lambda p: p["value"])
    return kept_entities(entities).select(F.col("id").alias("openaire_id"), F.col("type").alias("openaire_type"), dois.alias("dois"))


def describe_edges(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """Edges with ``source_type``, ``source_dois``, ``target_type`` and ``target_dois``; null for unknown entities.

    Entity ids are unique.  Both joins need the entities dealt by id, so Spark
    reads and shuffles them once.
    """
    for end in ("source", "target"):
        edges = edges.join(ends.select(F.col("openaire_id").alias(end), F.col("openaire_type").alias(f"{end}_type"),
                                       F.col("dois").alias(f"{end}_dois")), on=end, how="left")
    return edges


def described_relations(relations: DataFrame, entities: DataFrame,
                        relation_types: Sequence[str] = EXTRACTED_RELATION_TYPES) -> DataFrame:
    """Described edges of the given types that have a dataset at either end: all that the graph jobs read."""
    edges = _flat_edges(relations).filter(F.col("relType_name").isin(list(relation_types)))
    return describe_edges(edges, entity_ends(entities)).filter("source_type = 'dataset' OR target_type = 'dataset'")


def reconcile_described(described: DataFrame, doi_pairs: DataFrame) -> dict[str, DataFrame]:
    """Reconcile described edges with the corpus's DOI pairs.

    Returns ``edges`` (analysed edges), ``provenance``, ``endpoints``,
    ``relation_doi`` and ``relation`` (the per-pair crosstab with endpoint
    types and corpus flag).  Most outputs read ``described`` once more, so it
    should be a stored table.
    """
    analysed = flatten_relations(described)
    edges = analysed.select("source", "target", "relType_name", "provenance", "trust", "validated", "archive", "member", "line")
    ends = ["source_type", "target_type", "source_dois", "target_dois"]
    counts = [F.count_if(F.col("relType_name") == t).alias(t) for t in ANALYSED_RELATION_TYPES]
    pairs = analysed.groupBy("source", "target").agg(*counts, *[F.first(end).alias(end) for end in ends])
    combined = (pairs.select("source", "target", "source_type", "target_type", "target_dois", F.explode("source_dois").alias("doi_source"))
                .withColumn("doi_target", F.explode("target_dois")))
    relation_doi = flag_in_corpus(combined, doi_pairs).select(
        "source", "target", "source_type", "target_type", "doi_source", "doi_target", "in_corpus")
    relation = rollup_in_corpus(pairs, relation_doi).select(
        "source", "target", *ANALYSED_RELATION_TYPES, "source_type", "target_type", "in_corpus")
    return {"edges": edges, "provenance": relation_provenance(edges), "endpoints": endpoint_ids(edges),
            "relation_doi": relation_doi, "relation": relation}


def reconcile_edges(extracted: DataFrame, types: DataFrame, dois: DataFrame,
                    doi_pairs: DataFrame) -> dict[str, DataFrame]:
    """``reconcile_described`` for edges and entity tables that were extracted apart."""
    lists = dois.groupBy("openaire_id").agg(F.collect_list("doi").alias("dois"))
    return reconcile_described(describe_edges(extracted, types.join(lists, on="openaire_id", how="left")), doi_pairs)
