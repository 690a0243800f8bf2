import pytest

from citeweave.operators import works as W


def work(id_, doi=None, date="2020-01-01", insts=None, grants=None, topics=None, file_name="f1", type_="article"):
    authorships = None if insts is None else [(i,) for i in insts]
    return (f"https://x.org/{id_}", doi, (None, None), date, type_, type_, (True, None), authorships,
            grants, [], 1, topics, file_name)


def inst(id_, ror, lineage):
    return (f"https://x.org/{id_}", ror, lineage)


def test_ror_map_last_row_wins(spark):
    inst_rows = spark.createDataFrame(
        [("https://x.org/I1", "https://ror.org/a", "f", 0), ("https://x.org/I1", "", "f", 1),
         ("https://x.org/I2", None, "f", 2), ("https://x.org/I3", "https://ror.org/c", "f", 3)],
        "id string, ror string, __file string, __row bigint")
    got = {r.openalex_id: r.ror_id for r in W.institution_ror_map(inst_rows).collect()}
    assert got == {"I1": None, "I2": None, "I3": "c"}


def test_lineage_ror_keeps_length_order_and_copies(spark):
    sets = spark.createDataFrame(
        [("W1", "f", ["https://x.org/I3", "https://x.org/I1", "https://x.org/I5"]),
         ("W1", "f", ["https://x.org/I3", "https://x.org/I1", "https://x.org/I5"]),
         ("W2", "f", [])], "openalex_id string, file_name string, lineage array<string>")
    ror_map = spark.createDataFrame([("I1", "r1"), ("I3", "r3")], "openalex_id string, ror_id string")
    rows = sorted((r.openalex_id, r.lineage_ror) for r in W.map_lineage_to_ror(sets, ror_map).collect())
    assert rows == [("W1", ["r3", "r1", None]), ("W1", ["r3", "r1", None]), ("W2", [])]
