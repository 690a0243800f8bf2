import json

import pytest

from citeweave.operators import metadata as MD
from citeweave.operators.dedup import DuplicateKeyError


@pytest.fixture(scope="module")
def responses(spark):
    datacite = {"data": {"attributes": {"publisher": "Repo", "prefix": "10.5", "suffix": "x/v1",
                                        "creators": [{"affiliation": []}, {"affiliation": ["U"]}],
                                        "titles": [], "subjects": [], "fundingReferences": [{"funderName": "F"}]}}}
    crossref = {"message": {"publisher": "Pub", "title": ["T"], "subject": ["S"], "author": [{"affiliation": []}]}}
    rows = [("10.5/x/v1", "datacite", 200, json.dumps(datacite)),
            ("10.6/y", "datacite", 404, ""), ("10.6/y", "crossref", 200, json.dumps(crossref)),
            ("10.7/z", "datacite", 500, "error"), ("10.7/z", "crossref", 200, json.dumps(crossref)),
            ("10.8/w", "crossref", 200, json.dumps(crossref))]
    return spark.createDataFrame(rows, "doi string, registry string, status int, body string")


def test_datacite(responses):
    r = MD.datacite_metadata(responses).first()
    assert (r.repository, r.has_affiliation_data, r.title, r.subjects, r.prefix, r.suffix) == \
        ("Repo", True, "", [], "10.5", "x/v1")
    assert json.loads(r.funders[0]) == {"funderName": "F"}


def test_crossref_prefix_split_at_first_slash(responses):
    r = {x.doi: x for x in MD.crossref_metadata(responses).collect()}["10.6/y"]
    assert (r.repository, r.has_affiliation_data, r.title, r.subjects, r.funders, r.prefix, r.suffix) == \
        ("Pub", False, "T", ["S"], [], "10.6", "y")


def test_resolve_falls_back_only_on_404(responses):
    assert sorted(r.doi for r in MD.resolve_doi_metadata(responses).collect()) == ["10.5/x/v1", "10.6/y"]


def test_repository_subjects(spark):
    sheet = spark.createDataFrame(
        [("GEO", " geo ", "A; B"), ("dbSNP", "dbsnp", "C"), (None, "x", "D"), ("P", "pride", "omit from v2")],
        "title string, abbreviation string, fos_mapping string")
    got = {r.abbreviation: r.subjects for r in MD.repository_subjects(sheet).collect()}
    assert got == {"geo": ["A", "B"], "refsnp": ["C"]}


def test_repository_subjects_fails_on_alias_collision(spark):
    sheet = spark.createDataFrame([("E", "ega", "A"), ("E2", "ega.dataset", "B")],
                                  "title string, abbreviation string, fos_mapping string")
    with pytest.raises(DuplicateKeyError):
        MD.repository_subjects(sheet)


def test_parse_list_column_accepts_single_quotes(spark):
    df = spark.createDataFrame([("['a', \"it's\"]",), ("not a list",)], "s string")
    assert [r.s for r in MD.parse_list_column(df, "s").collect()] == [["a", "it's"], None]
