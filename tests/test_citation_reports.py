"""The institution reports against a plain pandas recount of the deduplicated citations."""

from collections import Counter

import pytest

from citeweave.operators import citations as CT
from citeweave.plans import citations


@pytest.fixture(scope="module")
def dedup(spark, small):
    table, labels = citations.deduplicated_citations(spark, small)
    return table, labels, table.toPandas()


def _rows_per_label(pdf, labels):
    for label in labels:
        yield label, pdf[pdf[f"affil_{label}"].fillna(False).astype(bool)]


def test_dedup_keeps_one_row_per_accession_and_citing_doi(dedup):
    _, _, pdf = dedup
    keys = Counter(zip(pdf["target_upper"], pdf["citing_doi"]))
    assert all(n == 1 for n in keys.values())


def test_summary_matches_recount(dedup):
    table, labels, pdf = dedup
    got = {r["label"]: r.asDict() for r in CT.institution_citation_summary(table, labels).collect()}
    flags = [f"affil_{lb}" for lb in labels]
    for label, rows in _rows_per_label(pdf, labels):
        if rows.empty:
            assert label not in got
            continue
        combos = {(t, *(bool(v) if v == v and v is not None else None for v in fl))
                  for t, *fl in rows[["target_upper", *flags]].itertuples(index=False)}
        want = {"num_citations": len(rows), "num_citing": rows["citing_doi"].nunique(),
                "num_unique_cited": len(combos), "num_distinct_cited": rows["target_upper"].nunique()}
        assert {k: got[label][k] for k in want} == want


def test_per_year_matches_recount(dedup):
    table, labels, pdf = dedup
    got = {(r["label"], r["publication_year"]): r["n"] for r in CT.citations_per_year(table, labels).collect()}
    want = Counter()
    for label, rows in _rows_per_label(pdf, labels):
        for year in rows["publication_year"].dropna():
            want[(label, int(year))] += 1
    assert got == dict(want)


def test_subject_counts_match_recount(dedup):
    table, _, pdf = dedup
    got = {r["subject"]: r["n"] for r in CT.subject_counts(table).collect()}
    want = Counter(s for subjects in pdf["cited_subjects"] if subjects is not None
                   for s in set(subjects) if s is not None)
    assert got == dict(want)


def test_top_repositories_match_recount(dedup):
    table, labels, pdf = dedup
    k = 3
    got = [(r["cited_repository"], r["n"]) for r in CT.top_repositories(table, labels[0], k).collect()]
    rows = next(rows for label, rows in _rows_per_label(pdf, labels) if label == labels[0])
    names = Counter(str(v).split(";", 1)[0] for v in rows["cited_repository"].dropna())
    ranked = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))
    top, rest = ranked[:k], ranked[k:]
    want = sorted(top, key=lambda kv: (kv[0] == "other", -kv[1], kv[0]))
    if rest:
        merged = dict(want)
        merged["other"] = merged.get("other", 0) + sum(n for _, n in rest)
        want = sorted(merged.items(), key=lambda kv: (kv[0] == "other", -kv[1], kv[0]))
    assert got == want


def test_domain_counts_match_recount(dedup):
    table, labels, pdf = dedup
    got = {(r["label"], r["citing_topic_domain"]): r["n"]
           for r in CT.institution_domain_counts(table, labels).collect()}
    want = Counter()
    for label, rows in _rows_per_label(pdf, labels):
        for domain in rows["citing_topic_domain"].dropna():
            want[(label, domain)] += 1
    assert got == dict(want)
