"""The source divergence audit against SQL that compares sources term by term.

All texts here are made up for the tests.
"""

import random
import tracemalloc

import duckdb
import numpy as np
import pytest

from citeweave.llm import jobs, source_audit
from citeweave.llm.source_audit_sql import SOURCE_DIVERGENCE_SQL


def test_level_products_equal_direct_differences():
    rng = np.random.default_rng(1)
    for terms, left, right in [(1, 1, 1), (700, 5, 3), (3000, 4, 4)]:
        a, b = (rng.zipf(1.3, (terms, size)).clip(0, 1 << 30) for size in (left, right))
        want = np.abs(a[:, :, None] - b[:, None, :]).sum(0)
        assert (source_audit.price_differences(a, b) == want).all()


def test_memory_of_level_products_is_bounded():
    rng = np.random.default_rng(3)
    prices = rng.integers(1, 1 << 30, (4096, 64))  # hardly any two alike, so that a block has as many levels as entries
    tracemalloc.start()
    source_audit.price_differences(prices, prices)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


@pytest.mark.parametrize("block", [None, 3])
def test_audit_equals_sql(spark, tmp_path, monkeypatch, block):
    if block:  # many blocks of terms and sources
        monkeypatch.setattr(source_audit, "TERMS", 2 * block)
        monkeypatch.setattr(source_audit, "SOURCES", block)
    rng = random.Random(2)
    words = ["the", "The", "été", "ÉTÉ", "中文", "don't", "x1y", "a", *(f"w{chr(97 + k)}" for k in range(26))]
    rows = [(k, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 40))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "S2", "", None, "é", "s3", "s4"])) for k in range(900)]
    rows += [(901, None, "fr", "a"), (902, "only here", "fr", "b"), (903, "", "fr", "c"), (904, "lonely", "xx", "a"), rows[0], rows[0]]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(path)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/*.parquet'")
        want = db.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    found = [tuple(row) for row in jobs.document_source_divergence(spark, str(tmp_path)).collect()]
    assert len(found) == len(want) and set(found) == set(want)
    assert {row[:2] for row in found} > {("fr", "a"), ("fr", "b"), ("fr", "c")}


def test_audit_of_tables(spark, small, tmp_path):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{small}/documents.parquet'")
        want = db.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    assert {tuple(row) for row in jobs.document_source_divergence(spark, small).collect()} == set(want)
    spark.read.parquet(f"{small}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_source_divergence(spark, str(tmp_path)).count() == 0
