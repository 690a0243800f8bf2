"""Inputs in unusual but valid forms keep their rows, and broken ones are not lost in silence.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from citeweave.operators import citations, corpus, records
from citeweave.streaming import mentions


def test_iso_times_with_optional_parts(spark):
    texts = ["2020-05-01T03:04Z", "2020-05-01T03:04:05.123456789Z", "2020-05-01T05:04:05+0200", "2020-05-01T03:04:05+00:00",
             "2020-05-01T03:04:05", "", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(corpus.parse_iso_timestamp("t").cast("string")).collect()
    assert [r[0] for r in rows] == ["2020-05-01 03:04:00", "2020-05-01 03:04:05.123456", "2020-05-01 03:04:05",
                                    "2020-05-01 03:04:05", None, None, None, None]


def test_text_after_a_record_rejects_the_line(spark):
    good = '{"acc_no": "G1", "api_response": "!a = b"}'
    lines = [good, good + " junk", good + good, f"{good}, {good}", "[1]", good[:-3], good + "]", f"{good}] {good}", good + "}", f'{good}}}, "a": {{}}']
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no long, line string")
    parsed, rejected = records.parse_record_lines(table)
    assert [r.line_no for r in parsed.collect()] == [0]
    assert sorted(r.line_no for r in rejected.collect()) == list(range(1, 10))


def test_streamed_csv_takes_the_repository_from_the_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "geo.csv").write_text("geo,PMCID,EXTID,SOURCE\nGSE1,PMC1,1,MED\n")
    source = mentions.mention_source(spark, str(tmp_path / "in"), fmt="csv")
    query = mentions.start_mention_ingest(spark, source, str(tmp_path / "out"), str(tmp_path / "state"))
    query.awaitTermination()
    row = mentions.read_mention_table(spark, str(tmp_path / "out")).first()
    assert (row.repository_europepmc, row.accession_number, row.PMCID) == ("geo", "GSE1", "PMC1")


def test_a_subject_counts_once_per_citation(spark):
    table = spark.createDataFrame([(["x", "x", "y"],), (["x", None],), (None,)], "cited_subjects array<string>")
    assert {r.subject: r.n for r in citations.subject_counts(table).collect()} == {"x": 2, "y": 1}


def test_tables_are_scanned_without_an_exchange(spark, medium):
    from citeweave.plans.tables import read_table
    plan = read_table(spark, medium, "text_mentions").select(F.upper("repository"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
