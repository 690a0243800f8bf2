from citeweave.operators import profiling as PR


def test_completeness_tells_absent_from_missing(spark):
    # Four made-up records: title present, empty, null and absent.
    doc = '[{"id": "a", "title": "x"}, {"id": "b", "title": ""}, {"id": "c", "title": null}, {"id": "d"}]'
    records = PR.json_array_records(spark.createDataFrame([(doc,)], "value string"))
    got = {r.field_name: (r.num_missing, r.num_absent, r.total, r.pct_missing)
           for r in PR.completeness_of_records(records).collect()}
    assert got["title"] == (2, 1, 4, "50.00%")


def test_falsy_values_and_types(spark):
    doc = ('[{"id": "a", "n": 0, "f": false, "o": {}, "l": [], "z": "0", "t": {"title": null},'
           ' "p": {"title": "x", "k": 1}}]')
    records = PR.json_array_records(spark.createDataFrame([(doc,)], "value string"))
    got = {(r.parent, r.field): r.type for r in PR.field_type_profile(records).collect()}
    assert got[(None, "n")] == "missing" and got[(None, "f")] == "missing"
    assert got[(None, "o")] == "missing" and got[(None, "l")] == "missing"
    assert got[(None, "z")] == "string" and got[(None, "t")] == "object"
    assert got[("t", "title")] == "missing" and got[("p", "k")] == "number" and got[("p", "title")] == "string"


def test_column_completeness_matches_record_completeness(spark, small):
    table = spark.read.parquet(f"{small}/citation_assertions.parquet")
    by_columns = {r.field_name: r.num_missing for r in PR.completeness_of_columns(table).collect()}
    by_records = {r.field_name: r.num_missing for r in PR.completeness_of_records(PR.record_variants(table)).collect()}
    assert by_columns == by_records
