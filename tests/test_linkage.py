"""Article identities, organisations and exports on hand-made rows.

All identifiers and names here are made up for the tests.
"""

import csv
import glob
import gzip
import json
import tempfile
from citeweave.operators import citations as CT
from citeweave.operators import corpus as C
from citeweave.plans import citations, coverage
from citeweave.plans.jobs import main


def test_depositor_study_keeps_every_assertion_of_the_repository(spark, small):
    rows = citations.repository_affiliations(spark, small)
    raw = {r.id: r for r in C.flatten_corpus(spark.read.parquet(f"{small}/citation_assertions.parquet"))
           .where("lower(repository) = 'gene expression omnibus'").collect()}
    found = rows.collect()
    assert {r.id for r in found} == set(raw)
    for r in found:
        want = raw[r.id]
        assert (r.cited_subjects, r.cited_funders, r.corpus_has_affils) == (want.subjects, want.funders, bool(want.affiliations))
        assert r.target_upper == (want.dataset and want.dataset.upper())


def test_jobs_write_contacts_institutions_and_works(spark, small):
    scratch = tempfile.mkdtemp(prefix="run-")
    records = [("GSE1", "!s_contact_institute = Lab, \"A\"\r\n!s_contact_city = X"), ("GSE2", None)]
    spark.createDataFrame(records, "acc_no string, api_response string").selectExpr(
        "*", "'f' file_name", "1L line_no").write.parquet(f"{scratch}/records")
    main(["depositor-contacts", "--records", f"{scratch}/records", "--output", f"{scratch}/contacts"])
    written = [row for path in glob.glob(f"{scratch}/contacts/*.csv") for row in csv.DictReader(open(path, newline=""))]
    assert sorted((r["acc"], r["contact_institute"], r["contact_city"]) for r in written) == [("GSE1", 'Lab, "A"', "X"), ("GSE2", "", "")]

    main(["institutions-extract", "--snapshot", f"{small}/institutions.parquet", "--output", f"{scratch}/institutions"])
    lines = [json.loads(line) for path in sorted(glob.glob(f"{scratch}/institutions/*.gz")) for line in gzip.open(path, "rt")]
    assert lines == [r.asDict() for r in spark.read.parquet(f"{small}/institutions.parquet").coalesce(1).collect()]

    works = spark.read.parquet(f"{small}/scholarly_works.parquet")
    works.write.json(f"{scratch}/works")
    wanted = sorted({r.id for r in works.select("id").limit(3).collect()})
    with open(f"{scratch}/ids.txt", "w") as out:
        out.write("\n".join([*wanted, "W0"]))
    main(["works-by-ids", "--snapshot", f"{scratch}/works", "--ids", f"{scratch}/ids.txt", "--output", f"{scratch}/out"])
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/found").collect()) == sorted(w.rsplit("/", 1)[-1] for w in wanted)


def test_citation_jobs_write_what_the_table_jobs_return(spark, small):
    scratch = tempfile.mkdtemp(prefix="run-")
    coverage.mention_ingest(spark, small).write.parquet(f"{scratch}/mentions")
    coverage.corpus(spark, small).write.parquet(f"{scratch}/corpus")
    spark.read.parquet(f"{small}/id_crosswalk.parquet").coalesce(1).write.option("header", True).csv(f"{scratch}/crosswalk")
    spark.read.parquet(f"{small}/scholarly_works.parquet").write.json(f"{scratch}/works")
    inputs = ["--mentions", f"{scratch}/mentions", "--crosswalk", f"{scratch}/crosswalk", "--works", f"{scratch}/works"]
    main(["citations-export", *inputs, "--corpus", f"{scratch}/corpus", "--responses", f"{small}/registry_responses.parquet",
          "--subjects", f"{small}/repository_sheet.parquet", "--output", f"{scratch}/export"])
    written = [row for path in glob.glob(f"{scratch}/export/*.csv") for row in csv.DictReader(open(path, newline=""))]
    want = citations.citations_export(spark, small).collect()
    assert list(written[0]) == CT.EXPORTED_COLUMNS
    assert (sorted((r["target"], r["citing_doi"], json.loads(r["cited_subjects"] or "null") or []) for r in written)
            == sorted((r.target or "", r.citing_doi, r.cited_subjects or []) for r in want))
    main(["cited-dois", *inputs, "--output", f"{scratch}/dois"])
    assert ({r.value for r in spark.read.text(f"{scratch}/dois").collect()}
            == {r.doi for r in citations.cited_doi_worklist(spark, small).collect()})
