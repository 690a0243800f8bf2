import pytest

from citeweave.functions.identifiers import clean_doi, last_segment, strip_doi_url, trim_unicode

# Input text and its canonical DOI (None: not a DOI).
DOI_CASES = [
    ("https://doi.org/10.1234/ABC.Def", "10.1234/abc.def"),
    ("  doi:10.1/x  ", "10.1/x"),
    ("10.1/a\u2010b", "10.1/a-b"),
    ("10.1/a\u2013b", "10.1/a\u2013b"),
    ("see 10.1/a, and 10.2/b", "10.1/a"),
    ("10.1/a#frag", "10.1/a"),
    ('"10.1/a".', "10.1/a"),
    ("10.1/a..", "10.1/a."),
    ("10.1/a.#x", "10.1/a"),
    ("(10.1/a);", "10.1/a);"),
    ("10.1/a\u200bb", "10.1/ab"),
    ("10.1/a\u00a0b", "10.1/a"),
    ("10.1/a\u001fb", "10.1/a"),
    ("10.1/e\u0301", "10.1/e"),
    ("10.1/\u00c9", "10.1/\u00e9"),
    ("10.\u0661\u0662/a", "10.\u0661\u0662/a"),
    ("10.1/#x", "10.1/"),
    ("110.5/x", "10.5/x"),
    ("10.1.2/x", None),
    ("10.1/", None),
    ("10.1%2Fx", None),
    ("GSE12345", None),
    ("nan", None),
    ("", None),
    (None, None),
]


def test_clean_doi_cases(spark):
    df = spark.createDataFrame(DOI_CASES, "x string, want string")
    rows = df.select("x", "want", clean_doi("x").alias("got")).collect()
    assert [(r.x, r.got) for r in rows if r.got != r.want] == []


def test_clean_doi_is_not_idempotent(spark):
    once = spark.createDataFrame([("10.1/a..",)], "x string").select(clean_doi("x").alias("y"))
    twice = once.select(clean_doi("y").alias("z")).first().z
    assert once.first().y == "10.1/a." and twice == "10.1/a"


@pytest.mark.parametrize("value,want", [("https://x.org/a/b/W1", "W1"), ("W2", "W2"), (None, None)])
def test_last_segment(spark, value, want):
    df = spark.createDataFrame([(value,)], "x string")
    assert df.select(last_segment("x")).first()[0] == want


def test_strip_doi_url_keeps_case(spark):
    df = spark.createDataFrame([("https://doi.org/10.1/ABC",), ("10.2/x",), (None,)], "x string")
    assert [r[0] for r in df.select(strip_doi_url("x")).collect()] == ["10.1/ABC", "10.2/x", None]


def test_trim_unicode_removes_cr_and_nbsp(spark):
    df = spark.createDataFrame([("  Lima\r\n",)], "x string")
    assert df.select(trim_unicode("x")).first()[0] == "Lima"
