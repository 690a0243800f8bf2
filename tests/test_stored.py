"""Stored tables: built once, rebuilt when an input or a parameter changes."""

import os
import shutil
import uuid

import pytest

from citeweave.operators import citations as CT
from citeweave.plans import citations
from citeweave.session import shared_folder
from citeweave.stored import stored_table


def test_a_table_is_rebuilt_only_when_something_changes(spark, tmp_path):
    source, built = f"{tmp_path}/numbers.parquet", []

    def total(parameters):
        def build():
            built.append(parameters)
            return spark.read.parquet(source).groupBy().sum("id")
        return stored_table(spark, "total", [source], parameters, build).first()[0]

    spark.range(4).write.parquet(source)
    assert [total([1]), total([1]), total([2])] == [6, 6, 6] and built == [[1], [2]]
    spark.range(4).write.mode("append").parquet(source)
    assert [total([1]), total([1])] == [12, 12] and built == [[1], [2], [1]]


def test_a_broken_off_attempt_is_not_read(spark, tmp_path):
    source, name = f"{tmp_path}/numbers.parquet", f"attempt-{uuid.uuid4().hex}"
    spark.range(3).write.parquet(source)

    def folders():
        return [folder for folder in os.listdir(shared_folder(spark)) if folder.startswith(name)]

    def count():
        return stored_table(spark, name, [source], str(tmp_path), lambda: spark.read.parquet(source)).count()

    assert count() == 3
    (folder,) = folders()
    os.remove(os.path.join(shared_folder(spark), folder, "_SUCCESS"))
    assert count() == 3
    assert len(folders()) == 2


def test_reports_share_one_consolidation(spark, small, tmp_path, monkeypatch):
    folder = f"{tmp_path}/tables"
    shutil.copytree(small, folder, copy_function=shutil.copyfile)
    runs, consolidate = [], CT.consolidate_citations
    monkeypatch.setattr(CT, "consolidate_citations", lambda *given: runs.append(1) or consolidate(*given))
    for report in ("institution_citation_summary", "citations_per_year", "subject_counts", "top_repositories",
                   "institution_domain_counts", "dedup_citations", "consolidate_citations", "fill_cited_metadata",
                   "fill_subjects_by_repository"):
        assert getattr(citations, report)(spark, folder).count() >= 0
    assert len(runs) == 1
    first = citations.dedup_citations(spark, folder).count()
    mentions = spark.read.parquet(f"{folder}/text_mentions.parquet").where("false")
    mentions.write.parquet(f"{tmp_path}/none")
    shutil.copy(next(p for p in (tmp_path / "none").iterdir() if p.suffix == ".parquet"), f"{folder}/text_mentions.parquet")
    assert first > 0 and citations.dedup_citations(spark, folder).count() == 0 and len(runs) == 2


@pytest.mark.parametrize("report", ["citations_per_year", "top_repositories"])
def test_reports_read_only_their_columns(spark, small, report):
    plan = getattr(citations, report)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "citing_openalex_funders" not in plan
