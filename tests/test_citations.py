import pytest

from citeweave.operators import citations as CT


def test_subject_fallback_tiers(spark):
    cites = spark.createDataFrame(
        [("t1", "r1", ["a"], None), ("t2", "r1", [], None), ("t3", "r1", None, None), ("t4", "r9", [], None)],
        "target string, cited_repository string, cited_subjects array<string>, cited_funders array<string>")
    meta = spark.createDataFrame(
        [("t1", "", True, "R", ["b"], []), ("t2", "T", False, "R", ["b"], []), ("t3", None, None, "R", [], []),
         ("t4", "x", None, "R", [], [])],
        "doi string, title string, has_affiliation_data boolean, repository string, subjects array<string>, "
        "funders array<string>")
    sheet = spark.createDataFrame([("r1", ["c"])], "abbreviation string, subjects array<string>")
    filled = CT.fill_subjects_by_repository(CT.fill_cited_metadata(cites, meta), sheet)
    got = {r.target: (r.cited_subjects, r.cited_title, r.cited_funders) for r in filled.collect()}
    assert got == {"t1": (["a"], None, []), "t2": (["b"], "T", []), "t3": (["c"], None, []), "t4": (None, "x", [])}


def test_pseudo_repository_doi_becomes_publisher(spark):
    cites = spark.createDataFrame([("10.1/d", "doi"), ("10.1/e", "doi"), ("GSE1", "geo")],
                                  "target string, cited_repository string")
    cites = cites.selectExpr("*", "CAST(NULL AS array<string>) AS cited_subjects",
                             "CAST(NULL AS array<string>) AS cited_funders")
    meta = spark.createDataFrame([("10.1/d", "T", True, "Zenodo", [], [])],
                                 "doi string, title string, has_affiliation_data boolean, repository string, "
                                 "subjects array<string>, funders array<string>")
    got = {r.target: (r.cited_repository, r.doi_api_has_affils) for r in CT.fill_cited_metadata(cites, meta).collect()}
    assert got == {"10.1/d": ("Zenodo", True), "10.1/e": (None, None), "GSE1": ("geo", None)}


def test_institution_summary_counts_both_ways(spark):
    cites = spark.createDataFrame([("D", "x", True, False), ("D", "y", True, True)],
                                  "target_upper string, citing_doi string, affil_a boolean, affil_b boolean")
    got = {r.label: (r.num_citations, r.num_citing, r.num_unique_cited, r.num_distinct_cited)
           for r in CT.institution_citation_summary(cites, ["a", "b"]).collect()}
    assert got == {"a": (2, 2, 2, 1), "b": (1, 1, 1, 1)}


def test_top_k_keeps_totals(spark):
    rows = [(f"repo{i:02d}", True) for i in range(1, 14) for _ in range(i)]
    cites = spark.createDataFrame(rows, "cited_repository string, affil_a boolean")
    out = [(r.cited_repository, r.n) for r in CT.top_repositories(cites, "a", 11).collect()]
    assert len(out) == 12 and out[-1] == ("other", 3) and sum(n for _, n in out) == sum(range(1, 14))


def test_top_field_shares_labels(spark):
    cites = spark.createDataFrame([("Medicine",)] * 3 + [("Other field",)] + [(None,)], "citing_topic_field string")
    rows = CT.top_field_shares(cites, k=1).collect()
    assert [(r.field, r.n, r.label) for r in rows] == [("Medicine", 3, "Medicine (75.0%)"), ("other", 1, "other (25.0%)")]


def test_dedup_citations_first_by_corpus_id(spark):
    cites = spark.createDataFrame([("A", "d", "c2", "a", "P2"), ("A", "d", "c1", "a", "P1"), ("A", "d", None, "a", "P0")],
                                  "target_upper string, citing_doi string, corpus_id string, target string, PMCID string")
    assert [r.corpus_id for r in CT.dedup_citations(cites).collect()] == ["c1"]


@pytest.mark.parametrize("job", ["consolidate_citations", "fill_cited_metadata"])
def test_consolidated_columns(spark, small, job):
    from citeweave.plans import citations
    df = getattr(citations, job)(spark, small)
    cols = df.columns
    assert len(cols) == 27 and cols[:3] == ["target", "PMCID", "EXTID"] and cols[-1] == "publication_year"
    assert df.count() > 0
