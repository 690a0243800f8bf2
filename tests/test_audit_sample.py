"""The audit sample against a plain pandas redraw from the same match and corpus tables."""

import hashlib
from collections import Counter

import pytest

from citeweave.plans import coverage

N, SEED = 50, 113


def _draw(pairs, n=N, seed=SEED):
    """Per group, the n distinct non-null keys of smallest md5("<seed>:<key>"), ties by key."""
    groups = {}
    for group, key in set(pairs):
        if group is None or key is None:
            continue
        groups.setdefault(group, set()).add(key)
    drawn = {}
    for group, keys in groups.items():
        ranked = sorted(keys, key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k))[:n]
        drawn[group] = sorted(ranked)
    return drawn


@pytest.fixture(scope="module")
def tables(spark, medium):
    found = coverage.mention_corpus_matches(spark, medium).toPandas()
    corp = coverage.corpus(spark, medium).toPandas()
    unmatched = coverage.corpus_unmatched(spark, medium).toPandas()
    sample = coverage.audit_sample(spark, medium, N, SEED).toPandas()
    return found, corp, unmatched, sample


def test_pools_match_a_redraw(tables):
    found, corp, unmatched, sample = tables
    corpus_dois = set(corp.loc[corp["publication_is_doi"], "publication"])
    matched = _draw((r, d) for r, d, c in found[["repository_europepmc", "DOI", "corpus_id"]].itertuples(index=False)
                    if c is not None)
    outside = _draw((r, d) for r, d in found[["repository_europepmc", "DOI"]].itertuples(index=False)
                    if d not in corpus_dois)
    lowered = unmatched["repository"].str.lower()
    corpus_pool = _draw(zip(lowered, unmatched["publication"]))

    want_rows = Counter()
    want_index = {}
    for pool, drawn, rows, repo_col, doi_col in [
            ("matched", matched, found, found["repository_europepmc"], "DOI"),
            ("outside_corpus", outside, found, found["repository_europepmc"], "DOI"),
            ("corpus_unmatched", corpus_pool, unmatched, lowered, "publication")]:
        for repo, dois in drawn.items():
            for i, doi in enumerate(dois):
                want_index[(pool, repo, doi)] = i
            chosen = set(dois)
            for r, d in zip(repo_col, rows[doi_col]):
                if r == repo and d in chosen:
                    want_rows[(pool, repo)] += 1

    got_rows = Counter(zip(sample["pool"], sample["repository"]))
    assert got_rows == want_rows
    got_index = {(p, r, d): i for p, r, d, i in sample[["pool", "repository", "DOI", "doi_index"]]
                 .itertuples(index=False)}
    assert got_index == want_index


def test_found_flag_follows_the_match(tables):
    _, _, _, sample = tables
    assert (sample["found_in_corpus"] == sample["corpus_id"].notna()).loc[sample["pool"] != "corpus_unmatched"].all()
    assert not sample.loc[sample["pool"] == "corpus_unmatched", "found_in_corpus"].any()


def test_some_group_reaches_the_sample_size(tables):
    _, _, _, sample = tables
    sizes = sample.groupby(["pool", "repository"])["DOI"].nunique()
    assert sizes.max() == N
