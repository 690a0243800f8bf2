import json

import pytest

from citeweave.operators import records as R

# Made-up downloaded records for the test: CRLF line ends, a repeated key,
# ' = ' inside a value, a response without keys and a truncated line.
GSE1 = ("!Series_contact_institute = Old\r\n!Series_contact_institute = A = B\r\n"
        "!Series_contact_country = Peru\r\n")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("b.jsonl", 1, json.dumps({"acc_no": "GSE1", "api_response": GSE1})),
            ("b.jsonl", 2, json.dumps({"acc_no": "GDS2", "api_response": "<html></html>"})),
            ("b.jsonl", 3, '{"acc_no": "GSE3", "api_resp')]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_ingest_quarantines_truncated_line(lines):
    records, rejects = R.parse_record_lines(lines)
    assert sorted(r.acc_no for r in records.collect()) == ["GDS2", "GSE1"]
    assert [(r.file_name, r.line_no) for r in rejects.collect()] == [("b.jsonl", 3)]


def test_fields_and_contacts(lines):
    records, _ = R.parse_record_lines(lines)
    fields = R.record_fields(records).collect()
    gse1 = sorted((f.pos, f.key, f.value) for f in fields if f.acc == "GSE1")
    assert gse1 == [(0, "Series_contact_institute", "Old"), (1, "Series_contact_institute", "A = B"),
                    (2, "Series_contact_country", "Peru")]
    assert [(f.pos, f.key) for f in fields if f.acc == "GDS2"] == [(None, None)]
    contacts = {c.acc: c for c in R.record_contacts(records).collect()}
    assert (contacts["GSE1"].contact_institute, contacts["GSE1"].contact_country) == ("A = B", "Peru")
    assert all(contacts["GDS2"][f] is None for f in R.CONTACT_FIELDS)


def test_field_stats_count_records_without_keys(lines):
    records, _ = R.parse_record_lines(lines)
    stats = {s.key: s for s in R.record_field_stats(R.record_field_counts(R.record_fields(records)), records).collect()}
    s = stats["Series_contact_institute"]
    assert (s.mean_count, s.share_present, s.max_count) == (1.0, 0.5, 2)


def test_affiliation_query_text(spark):
    aff = spark.createDataFrame([("A = B", None, "  ", "Peru\r"), (" ", "Lima", None, None)],
                                "contact_institute string, contact_city string, contact_state string, contact_country string")
    assert sorted(r.q for r in R.affiliation_queries(aff).collect()) == [", Lima", "A = B, Peru"]


def test_first_candidate_and_reconcile(spark):
    cands = spark.createDataFrame(
        [(0, "A = B, Peru", [(("https://ror.org/1", [("Alpha",), ("AL",)]), True, 0.9, "A")]),
         (1, "Nowhere", [])],
        "idx bigint, q string, items array<struct<organization:struct<id:string,names:array<struct<value:string>>>,"
        "chosen:boolean,score:double,substring:string>>")
    first = {r.q: r for r in R.first_candidate(cands).collect()}
    assert (first["A = B, Peru"].first_result_name, first["A = B, Peru"].first_result_score) == ("Alpha", 0.9)
    assert first["Nowhere"].first_result_ror_id is None
    queries = spark.createDataFrame([("A = B", "A = B, Peru"), ("C", "C")], "contact_institute string, q string")
    got = {r.q: r.first_result_ror_id for r in R.reconcile_affiliations(queries, R.first_candidate(cands)).collect()}
    assert got == {"A = B, Peru": "https://ror.org/1", "C": None}


def test_pending_accessions(spark):
    mentions = spark.createDataFrame([("gse1", "geo"), ("GSE2", "geo"), ("P1", "uniprot")],
                                     "accession_number string, repository_europepmc string")
    records = spark.createDataFrame([("GSE1",)], "acc_no string")
    assert [r.accession for r in R.pending_accessions(mentions, records).collect()] == ["GSE2"]
