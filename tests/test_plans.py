"""Physical-plan properties of the table jobs."""

import pytest

from citeweave.operators.graph import described_relations
from citeweave.plans import citations, coverage, graph, profiling, records, works
from citeweave.plans.tables import read_table

JOBS = {
    coverage: ["normalize_dois", "classify_identifiers", "corpus_doi_pairs", "mention_ingest", "mention_repository_conflicts", "clean_crosswalk",
               "mention_publication_dois", "mention_corpus_matches", "mention_coverage", "mentions_outside_corpus",
               "corpus_unmatched", "doi_overlap", "corpus_accession_repositories", "accession_prefix_counts",
               "duplicate_keys", "null_profile", "mention_repository_counts", "accession_multiplicity", "sample_rows",
               "audit_sample", "identifier_worklist"],
    graph: ["graph_entity_types", "graph_entity_dois", "dataset_entity_ids", "relations_touching_datasets",
            "flatten_relations", "graph_relation_provenance", "graph_relation_crosstab", "graph_relation_doi",
            "graph_endpoint_ids", "graph_restrict_to_endpoints", "graph_relation_type_counts"],
    works: ["flatten_works", "work_institution_sets", "work_funder_set", "work_primary_topic", "dedup_works",
            "institution_ror_map", "works_lineage_ror", "works_cohort_extract", "entities_by_dois", "works_per_year",
            "work_type_counts", "topic_domain_counts", "work_affiliation_flags", "works_by_ids"],
    records: ["record_ingest", "record_rejects", "record_fields", "record_contacts", "record_field_counts", "record_field_stats",
              "pending_accessions", "contact_institute_counts", "distinct_affiliations", "affiliation_queries", "first_candidate",
              "affiliation_reconcile", "datacite_metadata", "crossref_metadata", "doi_metadata_resolve",
              "repository_subjects", "record_batches_union", "qualified_contacts"],
    citations: ["consolidate_citations", "dedup_citations", "institution_citation_summary", "citations_per_year",
                "subject_counts", "top_repositories", "institution_domain_counts", "corpus_citing_works", "corpus_depositor_contacts",
                "repository_affiliations", "top_field_shares", "citing_domain_counts", "fill_cited_metadata", "fill_subjects_by_repository",
                "cited_doi_worklist", "citations_outside_cohort_years", "institution_citation_rates"],
    profiling: ["completeness_report", "field_type_profile"],
}
CASES = [(module, name) for module, names in JOBS.items() for name in names]

# Jobs whose only nested-loop join is against a one-row total.
ONE_ROW_TOTALS = {"record_field_stats"}


def _plan(spark, folder, module, name):
    return getattr(module, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_no_python_evaluation_and_no_pair_explosion(spark, small, module, name):
    plan = _plan(spark, small, module, name)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_TOTALS:
        assert "NestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(spark, small, coverage, "corpus_accession_repositories")
    assert "ReadSchema: struct<repository:struct<title:string>,dataset:string>" in plan


def test_filters_reach_the_relation_scan(spark, small):
    tables = [read_table(spark, small, name) for name in ("graph_relations", "graph_entities")]
    plan = described_relations(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(relType.name" in plan


def test_graph_jobs_do_not_scan_the_entities_again(spark, small):
    for name in ("graph_relation_crosstab", "graph_relation_doi", "graph_relation_type_counts"):
        assert "graph_entities" not in _plan(spark, small, graph, name)


@pytest.mark.parametrize("name,absent", [
    ("dedup_works", ["authorships", "grants", "topics", "datasets"]), ("works_per_year", ["grants", "topics", "datasets"]),
    ("work_affiliation_flags", ["grants", "topics", "datasets"])])
def test_work_jobs_read_only_the_nested_fields_they_need(spark, small, name, absent):
    plan = _plan(spark, small, works, name)
    assert not [field for field in absent if f"{field}:array" in plan]
