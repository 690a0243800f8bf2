import pytest
from citeweave.operators import graph as G
from citeweave.operators.corpus import corpus_doi_pairs


def test_first_edge_provenance_is_by_position(spark):
    rels = spark.createDataFrame(
        [("s", "t", ("Cites",), ("late", "0.99"), True, "relation_2.tar", "m", 1),
         ("s", "t", ("Cites",), ("early", ""), None, "relation_1.tar", "m", 7),
         ("s", "t", ("Cites",), None, False, "relation_1.tar", "m", 9)],
        "source string, target string, relType struct<name:string>, "
        "provenance struct<provenance:string,trust:string>, validated boolean, archive string, member string, line bigint")
    ids = spark.createDataFrame([("t",)], "openaire_id string")
    edges = G.flatten_relations(G.relations_touching(rels, ids))
    assert edges.count() == 3
    r = G.relation_provenance(edges).first()
    assert (r.provenance, r.trust, r.validated) == ("early", None, None)


def test_excluded_archives_and_doi_scheme(spark):
    ents = spark.createDataFrame(
        [("e1", "dataset", [("doi", "10.1/A"), ("DOI", "10.1/b"), ("doi", "10.1/A")], "dataset.tar", "m", 1),
         ("e2", "project", [("doi", "10.9/p")], "project.tar", "m", 1),
         ("e3", "dataset", None, "dataset.tar", "m", 2)],
        "id string, type string, pid array<struct<scheme:string,value:string>>, archive string, member string, line bigint")
    assert sorted(r.openaire_id for r in G.entity_types(ents).collect()) == ["e1", "e3"]
    assert [(r.openaire_id, r.doi) for r in G.entity_dois(ents).collect()] == [("e1", "10.1/A"), ("e1", "10.1/A")]
