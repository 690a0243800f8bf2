"""Strict DOI cleaning, and the command-line jobs around DOIs and institution groups.  All odd values are made up."""

import gzip
import json

import pytest

from citeweave.operators import mentions
from citeweave.plans.jobs import main


def test_strict_cleaning_fails_and_shows_the_value(spark):
    good = spark.createDataFrame([("https://doi.org/10.1/A",), ("10.2/b.",)], "DOI string")
    assert [r.doi_clean for r in mentions.normalize_dois(good, on_error="raise").collect()] == ["10.1/a", "10.2/b"]
    for bad in ("PMC12", "", None):
        rows = good.union(spark.createDataFrame([(bad,)], "DOI string"))
        assert [r.doi_clean for r in mentions.normalize_dois(rows).collect()] == ["10.1/a", "10.2/b", None]
        with pytest.raises(Exception, match=f'not a DOI: .*{bad or ""}'):
            mentions.normalize_dois(rows, on_error="raise").collect()
    with pytest.raises(ValueError):
        mentions.normalize_dois(good, on_error="drop")


def test_institution_groups_job_writes_the_chosen_fields(spark, tmp_path):
    rows = [("i/a", None, ["i/a", "i/top"]), ("i/b", "", ["i/b", "i/top", "i/top"]), ("i/top", "r", ["i/top"]), ("i/c", "r", None)]
    spark.createDataFrame(rows, "id string, ror string, lineage array<string>").write.parquet(f"{tmp_path}/institutions")
    main(["institution-groups", "--snapshot", f"{tmp_path}/institutions", "--output", f"{tmp_path}/out", "--groups", "i/top", "i/none",
          "--fields", "id", "ror"])
    lines = [json.loads(line) for part in (tmp_path / "out").glob("*.json.gz") for line in gzip.open(part)]
    assert sorted(lines, key=lambda row: row["id"]) == [{"id": "i/a", "ror": None}, {"id": "i/b", "ror": ""}, {"id": "i/top", "ror": "r"}]
