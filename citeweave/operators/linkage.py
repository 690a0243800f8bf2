"""Identifiers that name one article, and citation links that several sources hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.identifiers import clean_doi
from citeweave.operators.components import connected_components
from citeweave.operators.graph import ANALYSED_RELATION_TYPES, entity_dois
from citeweave.session import materialize


def article_identity_clusters(crosswalk: DataFrame, works: DataFrame) -> DataFrame:
    """(id_type, value, article_id, num_ids) per distinct PMID, PMCID and clean DOI.

    Each row of the id crosswalk and of the flat work records links the
    identifiers that it holds, and a chain of rows of any length makes one
    article.  ``article_id`` is its smallest ``id_type:value``.  Null, empty and
    uncleanable values name nothing.
    """
    rows = crosswalk.select("PMID", "PMCID", "DOI").union(works.select("pmid", "pmcid", "doi"))

    def typed(kind: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f"{kind}:"), value))

    named = F.array_compact(F.array(typed("pmid", F.col("PMID")), typed("pmcid", F.col("PMCID")),
                                    typed("doi", clean_doi("DOI"))))
    links = rows.select(named.alias("ids")).where("size(ids) > 0").select(
        F.get("ids", F.lit(0)).alias("a"), F.explode("ids").alias("b")).distinct()
    nodes = links.select(F.col("b").alias("node")).distinct()
    members = (nodes.join(connected_components(links), on="node", how="left")
               .select("node", F.coalesce("component", "node").alias("article_id")))
    sizes = members.groupBy("article_id").agg(F.count(F.lit(1)).alias("num_ids"))
    return members.join(sizes, on="article_id").select(
        F.substring_index("node", ":", 1).alias("id_type"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("value"), "article_id", "num_ids")


def _dataset_key(value: str) -> Column:
    return F.coalesce(clean_doi(value), F.nullif(F.upper(value), F.lit("")))


def citation_source_agreement(assertions: DataFrame, mention_dois: DataFrame, entities: DataFrame, relations: DataFrame,
                              relation_types: Sequence[str] = ANALYSED_RELATION_TYPES) -> DataFrame:
    """Which of corpus, text-mined mentions and scholarly graph hold each (publication, dataset) link.

    Publications are clean DOIs.  Datasets are clean DOIs, or else upper-cased
    text.  The graph holds every combination of the DOIs of an edge from a
    publication to a dataset.  Each source is reduced to distinct links first.
    """
    corpus = assertions.select(clean_doi("publication").alias("publication"), _dataset_key("dataset").alias("dataset"))
    mentions = mention_dois.select(F.col("DOI").alias("publication"), _dataset_key("accession_number").alias("dataset"))

    def dois(entity_type: str, end: str, name: str, key: Column) -> DataFrame:
        return (entity_dois(entities.where(F.col("type") == entity_type))
                .select(F.col("openaire_id").alias(end), key.alias(name)).dropna().distinct())

    edges = relations.where(F.col("relType.name").isin(list(relation_types))).select("source", "target").distinct()
    graph = (edges.join(dois("publication", "source", "publication", clean_doi("doi")), on="source")
             .join(dois("dataset", "target", "dataset", _dataset_key("doi")), on="target"))

    names = ["corpus", "mentions", "graph"]
    sources = dict(zip(names, [corpus, mentions, graph.select("publication", "dataset")], strict=True))
    held = None
    for name, links in sources.items():
        marked = links.dropna().distinct().select("publication", "dataset", *[F.lit(n == name).alias(f"in_{n}") for n in names])
        held = marked if held is None else held.union(marked)
    return held.groupBy("publication", "dataset").agg(*[F.max(f"in_{n}").alias(f"in_{n}") for n in names])


def dataset_reuse_ranking(assertions: DataFrame, mentions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Datasets ranked by the number of articles that cite them, over the corpus and the text-mined mentions.

    ``clusters`` tells which identifiers name one article.  Equal numbers share
    a rank.  Ranks come from the few distinct numbers, so the datasets are
    never sorted as a whole.
    """
    clean = clean_doi("publication")
    named = F.when(clean.isNotNull(), F.concat(F.lit("doi:"), clean)).when(
        (F.col("publication") != "") & (F.lower("publication") != "none"), F.concat(F.lit("pmcid:"), F.col("publication")))
    cited = assertions.select(_dataset_key("dataset").alias("dataset"), named.alias("node"), F.lit(True).alias("in_corpus")).union(
        mentions.select(_dataset_key("accession_number"),
                        F.when((F.col("PMCID") != "") & (F.lower("PMCID") != "none"), F.concat(F.lit("pmcid:"), F.col("PMCID"))), F.lit(False)))
    cited = cited.dropna().groupBy("dataset", "node").agg(F.max("in_corpus").alias("in_corpus"), F.min("in_corpus").alias("only_corpus"))
    nodes = clusters.select(F.concat("id_type", F.lit(":"), "value").alias("node"), "article_id")
    articles = (cited.join(nodes, on="node", how="left").groupBy("dataset", F.coalesce("article_id", "node").alias("article"))
                .agg(F.max("in_corpus").alias("in_corpus"), F.min("only_corpus").alias("only_corpus")))
    counted = materialize(articles.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("num_articles"), F.count_if("in_corpus").alias("num_in_corpus"),
        F.count_if(~F.col("only_corpus")).alias("num_in_mentions")), "dataset-articles")
    levels = counted.groupBy("num_articles").agg(F.count(F.lit(1)).alias("datasets"))
    above = F.sum("datasets").over(Window.orderBy(F.desc("num_articles")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = levels.select("num_articles", (F.coalesce(above, F.lit(0)) + 1).alias("rank"))
    return counted.join(ranks, on="num_articles").select("dataset", "num_articles", "num_in_corpus", "num_in_mentions", "rank")
