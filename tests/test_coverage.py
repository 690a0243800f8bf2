import pytest
from citeweave.operators import corpus as C


def test_flatten_corpus_classifies_and_parses(spark):
    raw = spark.createDataFrame(
        [("c1", None, None, None, None, "none", " GSE1 ", "2020-01-02T03:04:05Z", "eupmc", None, [], ["a"]),
         ("c2", None, ("P",), None, (None,), "DOI:10.1/X.", "10.2/y", "2020-01-02T03:04:05+00:00", None,
          ["{}"], None, None),
         ("c3", None, None, None, None, None, None, "31/12/2019", None, None, None, None)],
        "id string, title string, publisher struct<title:string>, journal struct<title:string>, "
        "repository struct<title:string>, publication string, dataset string, publishedDate string, "
        "source string, affiliations array<string>, funders array<string>, subjects array<string>")
    rows = {r.id: r for r in C.flatten_corpus(raw).collect()}
    assert (rows["c1"].publication, rows["c1"].publication_is_doi) == ("none", False)
    assert (rows["c1"].dataset, rows["c1"].dataset_is_doi) == (" GSE1 ", False)
    assert (rows["c2"].publication, rows["c2"].dataset) == ("10.1/x", "10.2/y")
    assert rows["c2"].publisher == "P" and rows["c2"].repository is None
    assert rows["c1"].publishedDate == rows["c2"].publishedDate
    assert rows["c3"].publishedDate is None and rows["c3"].dataset_is_doi is False
