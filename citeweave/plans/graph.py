"""Scholarly-graph reconciliation jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import graph as G
from citeweave.operators.corpus import corpus_doi_pairs
from citeweave.plans.tables import read_table, table_path
from citeweave.stored import stored_table


def described_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset edges with the types and DOIs of their ends, stored for all graph jobs."""
    return stored_table(
        spark, "described-relations", [table_path(folder, "graph_entities"), table_path(folder, "graph_relations")], None,
        lambda: G.described_relations(read_table(spark, folder, "graph_relations"), read_table(spark, folder, "graph_entities")))


def reconciliation(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    pairs = corpus_doi_pairs(read_table(spark, folder, "citation_assertions"))
    return G.reconcile_described(described_relations(spark, folder), pairs)


def graph_entity_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type, archive and member of every kept graph entity."""
    return G.entity_types(read_table(spark, folder, "graph_entities"))


def graph_entity_dois(spark: SparkSession, folder: str) -> DataFrame:
    """Every DOI identifier of every kept graph entity, uncleaned."""
    return G.entity_dois(read_table(spark, folder, "graph_entities"))


def dataset_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids of dataset entities."""
    return G.ids_of_type(graph_entity_types(spark, folder), "dataset")


def relations_touching_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Citation-like edges with a dataset at either end."""
    return described_relations(spark, folder).select(
        "source", "target", "relType_name", "provenance", "trust", "validated")


def flatten_relations(spark: SparkSession, folder: str) -> DataFrame:
    """The analysed edges with typed columns."""
    return reconciliation(spark, folder)["edges"].select(
        "source", "target", "relType_name", "provenance", "trust", "validated")


def graph_relation_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Provenance of the first edge per entity pair."""
    return reconciliation(spark, folder)["provenance"]


def graph_relation_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-type counts, endpoint types and corpus flag per entity pair."""
    return reconciliation(spark, folder)["relation"]


def graph_relation_doi(spark: SparkSession, folder: str) -> DataFrame:
    """Entity pairs expanded to DOI pairs, flagged by presence in the corpus."""
    return reconciliation(spark, folder)["relation_doi"]


def graph_endpoint_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids at either end of an analysed edge."""
    return reconciliation(spark, folder)["endpoints"]


def graph_restrict_to_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The entity type table cut down to analysed edge ends."""
    return G.restrict_to_ids(graph_entity_types(spark, folder), graph_endpoint_ids(spark, folder))


def graph_relation_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed edges per relation type and endpoint types, with how many of the pairs the corpus holds."""
    return G.relation_type_counts(reconciliation(spark, folder)["relation"])
