"""Command-line jobs: read raw inputs, run the operators, write outputs.

Run ``python -m citeweave <job> --help`` (or ``spark-submit`` with this
package on the Python path) for each job's arguments.  Every job builds its
session with the package defaults and leaves cluster settings (master,
executors, checkpoint folder) to the submitter.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from citeweave.operators import citations as CT
from citeweave.operators import corpus as C
from citeweave.operators import doi_quality as Q
from citeweave.operators import graph as G
from citeweave.operators import mentions as M
from citeweave.operators import metadata as MD
from citeweave.operators import profiling as PR
from citeweave.operators import records as R
from citeweave.operators import works as W
from citeweave.operators.dedup import assert_unique
from citeweave.plans.linkage import doi_sources
from citeweave.plans.tables import in_order
from citeweave.session import build_session
from citeweave.sources import files, sinks
from citeweave.sources.tar import read_tar_jsonl
from citeweave.stored import input_version
from citeweave.streaming import mentions as S

# Rows per output file for large tables.
PART_ROWS = 10_000_000
# Records per gzipped JSON-lines part of the works extract.
WORKS_PER_PART = 200_000

JOBS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], Callable]] = {}


def job(name: str, *arguments: tuple[str, dict]):
    """Register a job under ``name`` with its argparse arguments."""
    def register(fn):
        def configure(parser: argparse.ArgumentParser) -> None:
            for flag, options in arguments:
                parser.add_argument(flag, **options)
        JOBS[name] = (fn, configure)
        return fn
    return register


def req(help_text: str) -> dict:
    return {"required": True, "help": help_text}


@job("corpus-to-parquet", ("--input", req("folder of corpus JSON-array files")),
     ("--output", req("Parquet path of the corpus table")), ("--glob", {"default": "*.json"}))
def corpus_to_parquet(spark, a):
    """Typed corpus table; fails before writing when an assertion id repeats."""
    raw = files.read_json_arrays(spark, a.input, files.CORPUS_SCHEMA, a.glob)
    assert_unique(raw, ["id"], "citation assertions")
    sinks.write_parquet(C.flatten_corpus(raw), a.output)


@job("graph-entities", ("--graph", req("folder of entity tar archives")),
     ("--output", req("output folder (types/ and dois/)")))
def graph_entities(spark, a):
    """Entity type and DOI tables from the graph's entity archives."""
    entities = read_tar_jsonl(spark, a.graph, files.ENTITY_SCHEMA, "*.tar",
                              exclude_prefixes=G.EXCLUDED_ARCHIVE_PREFIXES).persist()
    sinks.write_parquet(G.entity_types(entities), f"{a.output}/types", PART_ROWS)
    sinks.write_parquet(G.entity_dois(entities), f"{a.output}/dois", PART_ROWS)
    entities.unpersist()


@job("graph-relations", ("--graph", req("folder searched recursively for relation_*.tar")),
     ("--types", req("entity type table")), ("--output", req("folder of gzipped JSON-lines parts")))
def graph_relations(spark, a):
    """Citation-like edges with a dataset at either end, as gzipped JSON lines."""
    relations = read_tar_jsonl(spark, a.graph, files.RELATION_SCHEMA, "relation_*.tar", recursive=True)
    datasets = G.ids_of_type(spark.read.parquet(a.types), "dataset")
    sinks.write_jsonl(G.relations_touching(relations, datasets), a.output, max_rows=PART_ROWS)


EXTRACTED_EDGE_SCHEMA = (
    "source string, target string, relType_name string, provenance string, trust string, "
    "validated boolean, archive string, member string, line bigint"
)


@job("graph-reconcile", ("--relations", req("extracted edges (JSON lines)")),
     ("--types", req("entity type table")), ("--dois", req("entity DOI table")),
     ("--corpus", req("corpus table")), ("--output", req("output folder")))
def graph_reconcile(spark, a):
    """Provenance, relation_doi and relation tables."""
    edges = files.read_jsonl(spark, a.relations, EXTRACTED_EDGE_SCHEMA).drop("file_name")
    out = G.reconcile_edges(edges, spark.read.parquet(a.types), spark.read.parquet(a.dois),
                            C.doi_pairs_of_corpus(spark.read.parquet(a.corpus)))
    for name in ("provenance", "relation_doi", "relation"):
        sinks.write_parquet(out[name], f"{a.output}/{name}")


@job("mention-ingest", ("--input", req("folder of per-repository mention CSVs")),
     ("--output", req("Parquet path of the deduplicated mentions")))
def mention_ingest(spark, a):
    """One mention per (PMCID, accession) from the repository CSV files."""
    raw = files.read_accession_csvs(spark, a.input)
    sinks.write_parquet(M.dedup_mentions(M.mention_rows(raw)), a.output)


@job("mention-stream", ("--source", req("landing folder of mention files")),
     ("--output", req("output folder")), ("--checkpoint", req("checkpoint folder")),
     ("--format", {"default": "parquet"}), ("--continuous", {"action": "store_true"}))
def mention_stream(spark, a):
    """Incremental mention ingest; rerun to resume from the checkpoint."""
    source = S.mention_source(spark, a.source, fmt=a.format)
    S.start_mention_ingest(spark, source, a.output, a.checkpoint, available_now=not a.continuous).awaitTermination()


@job("mention-coverage", ("--mentions", req("deduplicated mention table")),
     ("--crosswalk", req("crosswalk CSV (PMID, PMCID, DOI)")), ("--corpus", req("corpus table")),
     ("--output", req("folder of the CSV report")))
def mention_coverage(spark, a):
    """Per-repository coverage of mentions by the corpus, as headed CSV."""
    report = M.repository_coverage(publication_dois(spark, a.mentions, a.crosswalk), spark.read.parquet(a.corpus))
    sinks.write_csv_report(report, a.output)


@job("works-cohort", ("--snapshot", req("folder of gzipped JSON-lines work records")),
     ("--institutions", {"nargs": "+", "required": True, "help": "institution URLs"}),
     ("--years", {"nargs": 2, "type": int, "default": [2013, 2024]}),
     ("--output", req("folder of numbered parts")), ("--max-records", {"type": int, "default": WORKS_PER_PART}))
def works_cohort(spark, a):
    """Work records of an institution group and year range, appended as numbered parts; a rerun appends nothing twice."""
    works = files.read_jsonl(spark, a.snapshot, files.WORK_SCHEMA).drop("file_name")
    cohort = W.filter_snapshot(works, a.institutions, (a.years[0], a.years[1])).select(*W.HARVESTED_WORK_FIELDS)
    batch = json.dumps([sorted(a.institutions), a.years, input_version(spark, a.snapshot)])
    sinks.append_numbered_jsonl_parts(cohort, a.output, a.max_records, batch)


@job("entities-by-dois", ("--snapshot", req("work records (JSON lines)")), ("--corpus", req("corpus table")),
     ("--output", req("output folder (records/ and found/)")))
def entities_by_dois(spark, a):
    """Work records of the corpus's publication DOIs, and the DOIs found."""
    works = files.read_jsonl(spark, a.snapshot, files.WORK_SCHEMA)
    rows, found = W.entities_by_dois(works, C.corpus_publication_dois(spark.read.parquet(a.corpus)))
    sinks.write_jsonl(rows, f"{a.output}/records")
    sinks.write_id_list(found, "doi_clean", f"{a.output}/found")


@job("doi-metadata", ("--responses", req("stored registry answers (Parquet)")), ("--output", req("CSV folder")))
def doi_metadata(spark, a):
    """One metadata row per dataset DOI, as headed CSV with lists as JSON."""
    sinks.write_csv_report(MD.resolve_doi_metadata(spark.read.parquet(a.responses)), a.output)


@job("record-ingest", ("--input", req("folder of JSON-lines record files")),
     ("--output", req("output folder (records/ and rejects/)")), ("--glob", {"default": "*.jsonl"}))
def record_ingest(spark, a):
    """Parsed records and quarantined malformed lines."""
    records, rejects = R.parse_record_lines(files.read_numbered_lines(spark, a.input, a.glob))
    sinks.write_parquet(records, f"{a.output}/records")
    sinks.write_parquet(rejects, f"{a.output}/rejects")


@job("reconcile-affiliations", ("--contacts", req("record contacts table")),
     ("--candidates", req("stored organisation candidates (Parquet)")), ("--output", req("JSON-lines folder")))
def reconcile_affiliations(spark, a):
    """Depositor affiliations with their first organisation candidate, as JSON lines."""
    queries = R.affiliation_queries(R.distinct_affiliations(spark.read.parquet(a.contacts)))
    joined = R.reconcile_affiliations(queries, R.first_candidate(spark.read.parquet(a.candidates)))
    sinks.write_jsonl(joined, a.output, compression=None)


@job("pending-accessions", ("--mentions", req("deduplicated mention table")),
     ("--records", req("ingested record table")), ("--output", req("text folder")),
     ("--repository", {"default": "geo"}))
def pending_accessions(spark, a):
    """Accessions of one repository still to download, one per line."""
    pending = R.pending_accessions(spark.read.parquet(a.mentions), spark.read.parquet(a.records), a.repository)
    sinks.write_id_list(pending, "accession", a.output)


@job("identifier-worklist", ("--corpus", req("corpus table")), ("--output", req("text folder")),
     ("--repository", {"default": "Gene Expression Omnibus"}))
def identifier_worklist(spark, a):
    """Distinct upper-cased accessions the corpus cites for one repository."""
    sinks.write_id_list(C.identifier_worklist(spark.read.parquet(a.corpus), a.repository), "accession", a.output)


@job("completeness-report", ("--input", req("folder of corpus JSON-array files")),
     ("--output", req("CSV folder")), ("--glob", {"default": "*.json"}))
def completeness_report(spark, a):
    """Per-field missing and absent counts over raw corpus records, as CSV."""
    records = PR.json_array_records(files.read_json_array_documents(spark, a.input, a.glob))
    sinks.write_csv_report(PR.completeness_of_records(records), a.output)


@job("top-field-shares", ("--corpus", req("corpus table")), ("--works", req("work records (JSON lines)")),
     ("--output", req("CSV folder")), ("--repository", {"default": "Gene Expression Omnibus"}))
def top_field_shares(spark, a):
    """Top citing fields of one repository's citations, as CSV."""
    works = W.dedup_works(W.enriched_works(files.read_jsonl(spark, a.works, files.WORK_SCHEMA)))
    cited = CT.corpus_citing_works(spark.read.parquet(a.corpus), works, a.repository)
    sinks.write_csv_report(CT.top_field_shares(cited), a.output)


def publication_dois(spark, mentions: str, crosswalk: str):
    """Deduplicated mentions with the citing article's DOI, from a mention table and a crosswalk CSV."""
    ids = M.clean_crosswalk(files.read_csv_table(spark, crosswalk, "PMID string, PMCID string, DOI string",
                                                 na_values=M.MISSING_VALUE_TOKENS))
    return M.attach_publication_doi(spark.read.parquet(mentions), ids)


MENTION_INPUTS = [("--mentions", req("deduplicated mention table")), ("--crosswalk", req("crosswalk CSV (PMID, PMCID, DOI)"))]


@job("citations-export", *MENTION_INPUTS, ("--works", req("work records (JSON lines)")), ("--corpus", req("corpus table")),
     ("--responses", req("stored registry answers (Parquet)")), ("--subjects", req("curated repository sheet (Parquet)")),
     ("--institutions", {"nargs": "*", "default": [], "help": "institution URLs; all works if none are given"}),
     ("--output", req("CSV folder")))
def citations_export(spark, a):
    """The consolidated citation table as headed CSV with lists as JSON."""
    works = W.dedup_works(W.enriched_works(files.read_jsonl(spark, a.works, files.WORK_SCHEMA)))
    table = CT.citations_export(publication_dois(spark, a.mentions, a.crosswalk), works, spark.read.parquet(a.corpus),
                                MD.resolve_doi_metadata(spark.read.parquet(a.responses)),
                                MD.repository_subjects(spark.read.parquet(a.subjects)), a.institutions)
    sinks.write_csv_report(table, a.output)


@job("cited-dois", *MENTION_INPUTS, ("--works", req("work records (JSON lines)")), ("--output", req("text folder")))
def cited_dois(spark, a):
    """Dataset DOIs cited by the works, one per line, to look up in the DOI registries."""
    works = W.dedup_works(W.flatten_works(files.read_jsonl(spark, a.works, files.WORK_SCHEMA)))
    sinks.write_id_list(CT.cited_doi_worklist(publication_dois(spark, a.mentions, a.crosswalk), works), "doi", a.output)


@job("works-by-ids", ("--snapshot", req("work records (JSON lines)")), ("--ids", req("text file of work ids or URLs")),
     ("--output", req("output folder (records/ and found/)")))
def works_by_ids(spark, a):
    """Work records of a list of work ids, and the ids found."""
    ids = spark.read.text(a.ids).withColumnRenamed("value", "openalex_id")
    rows, found = W.entities_by_ids(files.read_jsonl(spark, a.snapshot, files.WORK_SCHEMA), ids)
    sinks.write_jsonl(rows, f"{a.output}/records")
    sinks.write_id_list(found, "openalex_id", f"{a.output}/found")


@job("depositor-contacts", ("--records", req("ingested record table")), ("--output", req("CSV folder")))
def depositor_contacts(spark, a):
    """Depositor contacts of each accession record, as headed CSV."""
    sinks.write_csv_report(R.record_contacts(spark.read.parquet(a.records)), a.output)


@job("institutions-extract", ("--snapshot", req("institutions table (Parquet)")), ("--output", req("JSON-lines folder")))
def institutions_extract(spark, a):
    """The institutions snapshot as gzipped JSON lines in table order: for a repeated id, the last record counts."""
    rows = in_order(spark.read.parquet(a.snapshot)).orderBy("__file", "__row")
    sinks.write_jsonl(rows.drop("__file", "__row"), a.output)


@job("institution-groups", ("--snapshot", req("institutions table (Parquet)")), ("--output", req("JSON-lines folder")),
     ("--groups", {"nargs": "*", "help": "institution URLs; every URL of a lineage if none are given"}),
     ("--fields", {"nargs": "+", "default": W.INSTITUTION_FIELDS}))
def institution_groups(spark, a):
    """Chosen fields of institutions and all their sub-units, as gzipped JSON lines."""
    groups = W.institution_groups(spark.read.parquet(a.snapshot), a.groups or None, a.fields)
    sinks.write_jsonl(groups.select(*a.fields), a.output)


@job("citing-dois", ("--corpus", req("corpus table")), ("--output", req("text folder")),
     ("--repository", {"default": "Gene Expression Omnibus"}))
def citing_dois(spark, a):
    """DOIs of the publications that cite one repository's data, one per line."""
    sinks.write_id_list(C.citing_doi_worklist(spark.read.parquet(a.corpus), a.repository), "doi", a.output)


@job("doi-quality", ("--tables", req("folder of landed tables")), ("--output", req("output folder (report/ and invalid/)")),
     ("--strict", {"action": "store_true", "help": "fail on the first missing or invalid DOI, and show it"}))
def doi_quality(spark, a):
    """How well the DOIs of every source can be linked, and the values that are none, as CSV."""
    sources = doi_sources(spark, a.tables)
    if a.strict:
        for table in sources.values():
            M.normalize_dois(table, table.columns[0], on_error="raise").write.format("noop").mode("overwrite").save()
    sinks.write_csv_report(Q.doi_quality_report(sources), f"{a.output}/report")
    sinks.write_csv_report(Q.invalid_dois(sources), f"{a.output}/invalid")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="citeweave", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="job", required=True)
    for name, (fn, configure) in JOBS.items():
        configure(commands.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0]))
    args = parser.parse_args(argv)
    spark = build_session(f"citeweave-{args.job}")
    JOBS[args.job][0](spark, args)
