"""URL filtering by curated rules and by association rules mined from them.

A curated rule blocks or allows a host with its subdomains below a path.  The
URLs that such rules decide are labelled examples: FP-growth finds combinations
of URL tokens that go with a verdict.  All other URLs count as examples without
one, so a combination is a rule only where the curated rules decide nearly all
URLs that fit it.  Rules are pruned by support and
confidence, and a rule is dropped if a shorter one inside it is at least as
sure.  The others are matched to the remaining URLs by an inverted index from
token to rule.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.mapping import map_texts

SUPPORT = 0.01
CONFIDENCE = 0.9
MOST_RULES = 5_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = re.compile(r"[a-z]+")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z in lower case, path) of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.coalesce(F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def url_tokens(host: str, path: str) -> list[str]:
    """Distinct tokens that rules combine: host labels by suffix, words of the host and folders of the path."""
    labels = host.split(".")
    suffixes = [f"host:{'.'.join(labels[k:])}" for k in range(max(0, len(labels) - 3), len(labels)) if host]
    words = [f"word:{word}" for word in _TOKEN.findall(host.lower())]
    folders = [f"path:{part}" for part in path.split("/")[1:-1]]
    return sorted({*suffixes, *words, *folders})


def _add_tokens(parts: DataFrame) -> DataFrame:
    """``parts`` with the tokens of its column ``text``, which holds host and path with a line break between them."""
    return map_texts(parts, lambda rows: [pa.array([url_tokens(*row.as_py().split("\n", 1)) for row in rows],
                                                   pa.list_(pa.string()))], "tokens array<string>")


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[tuple]:
    """(tokens, verdict, confidence, support) of the pruned rules, surest first, from (tokens, verdict) rows.

    Rows with a null verdict lower the confidence of all rules that fit them.
    Rules reach the driver one by one, shorter ones first, and a redundant one is
    dropped at once.  More than ``MOST_RULES`` others are an error: no rule is
    left out, so ``support`` has to rise.
    """
    baskets = labelled.select(F.when(F.col("verdict").isNull(), F.col("tokens")).otherwise(
        F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    found = (FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
             .where(F.col("consequent")[0].startswith("verdict:"))
             .where(~F.exists("antecedent", lambda item: item.startswith("verdict:")))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
                     "confidence", "support")
             .orderBy(F.size("tokens"), F.desc("confidence"), F.desc("support"), "tokens"))
    rules: list[tuple] = []
    for row in found.toLocalIterator():
        tokens = frozenset(row.tokens)
        if not any(other <= tokens and sure >= row.confidence for other, _, sure, _ in rules):
            if len(rules) == MOST_RULES:
                raise ValueError(f"over {MOST_RULES} URL rules have a support of {support}; ask for more support")
            rules.append((tokens, row.verdict, row.confidence, row.support))
    return sorted(rules, key=lambda rule: (-rule[2], -rule[3], sorted(rule[0])))


def _match(rules: list[tuple]):
    """Surest rule whose tokens a URL all has, by an inverted index; allow if there is none."""
    index = defaultdict(list)
    for number, (tokens, _, _, _) in enumerate(rules):
        for token in tokens:
            index[token].append(number)

    def verdicts(rows: pa.Array) -> list:
        found = []
        for row in rows:
            hits = Counter(number for token in url_tokens(*row.as_py().split("\n", 1)) for number in index.get(token, ()))
            best = min((number for number, count in hits.items() if count == len(rules[number][0])), default=None)
            found.append("allow" if best is None else rules[best][1])
        return [pa.array(found, pa.string())]
    return verdicts


def judge_urls(pages: DataFrame, curated: list[tuple[str, str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages``.

    ``curated`` holds (verdict, host, path prefix).  A curated rule fits its
    host and all subdomains if the URL's path starts with the rule's, and the
    longest fitting one decides.  The other URLs get the verdict of the mined
    rules, or allow.  A null URL, or one without ``://``, has no host.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, name, prefix in sorted(curated, key=lambda r: len(r[1] + r[2])):  # later ones win
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(prefix)
        rule, verdict = F.when(fits, name + prefix).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    parts = parts.select("*", rule.alias("rule"), verdict.alias("verdict"), F.concat("host", F.lit("\n"), "path").alias("text"))
    rules = mine_rules(_add_tokens(parts.select("verdict", "text")))
    return map_texts(parts, _match(rules), "mined string").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined").alias("verdict"))
