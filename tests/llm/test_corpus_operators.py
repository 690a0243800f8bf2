"""The training-corpus operators against brute force, exact round trips and held-out labels.

All texts, addresses and numbers here are made up for the tests.
"""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from citeweave.llm import (bpe, decontamination, language_model, near_duplicates, nearest, personal_data, quality,
                           token_counts, toxicity, url_rules)
from citeweave.llm.vocabulary import parse_vocabulary, read_tokenizer

SCHEMA = "doc_id long, text string, Score string, spans int"
ODD = ["", None, "one", "two words", "  \n\t ", "é中😀 <|endoftext|> x  y", "a" * 3000, "1.2.3.4 " * 700]


def table(spark, texts, start=0):
    """Documents with columns whose names clash with those that operators add, and one repeated row."""
    rows = [(start + k, text, "kept", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return read_tokenizer(spark)


@pytest.fixture(scope="module")
def pieces():
    rng = random.Random(4)
    parts = ["a", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "'s", "1", "½", "é", "中文", "<|endoftext|>", "<|end", "😀", "The", "--"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)] + [text or "" for text in ODD]


def test_encoding_equals_the_tokenizers_library(tokenizer, pieces):
    library, trie = Tokenizer.from_str(tokenizer), bpe.WordTrie(parse_vocabulary(tokenizer))
    encoded = trie.encode_texts(pieces)
    for text, ids in zip(pieces, encoded, strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert trie.decode(ids) == library.decode(want, skip_special_tokens=False) == text


def test_words_beyond_the_trie_equal_the_library(tokenizer):
    rng = random.Random(5)
    words = ["".join(rng.choices(letters, k=rng.randint(20, 400)))
             for letters in ["ab", "interationalsed", "aaaaaaab", "中文字é", "=-", "0123456789"] for _ in range(60)]
    words.append("".join(rng.choices("ACGT", k=300_000)))
    library, trie = Tokenizer.from_str(tokenizer), bpe.WordTrie(parse_vocabulary(tokenizer))
    for word, ids in zip(words, trie.encode_texts(words), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_spliced_counts_equal_whole_counts(tokenizer, pieces):
    library = Tokenizer.from_str(tokenizer)
    counter = token_counts.TokenCounter(parse_vocabulary(tokenizer), chunk=60, overlap=4)
    for text in [*pieces[:700], " ".join(pieces[:200])]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_tokens_of_odd_documents(spark, tokenizer):
    docs = table(spark, ODD)
    encoded = bpe.add_tokens(docs, tokenizer, decoded="decoded").collect()
    assert [row.decoded for row in encoded] == [row.text or "" for row in docs.collect()]
    assert token_counts.add_token_counts(docs.where("false"), tokenizer).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 250])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    if block == 250:  # split the families, with as little help from chance meetings as possible
        for name, value in {"BLOCK_SHINGLES": block, "BLOCK_ROUNDS": 1, "CENTRES": 0}.items():
            monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(1)
    texts = list(ODD)
    for family in range(6):
        base = prose(family, 90).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())[2:6]
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(table(spark, texts), shingle_words=3, similarity=85).collect()
    assert len(found) == len(texts) + 1
    assert all((row.component_id, row.n_shingles) == (group[row.doc_id], len(sets[row.doc_id])) for row in found)
    assert near_duplicates.near_duplicate_groups(table(spark, ODD).where("false")).count() == 0


def test_join_groups_connects_as_all_pairs_would():
    rng = np.random.default_rng(2)
    for size in (1, 2, 30, 80):
        linked = rng.random((size, size)) < 1.2 / size
        linked |= linked.T | np.eye(size, dtype=bool)
        reach = np.linalg.matrix_power(linked.astype(float), size) > 0
        group = list(range(size))
        for a, b in near_duplicates.join_groups(size, lambda i, m=linked: m[i]):
            group = [group[a] if g == group[b] else g for g in group]
        assert all((group[a] == group[b]) == reach[a, b] for a in range(size) for b in range(size))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(300, 8)), 1)
    x[100:160] = x[100]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for row in nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    for query in range(0, 300, 20):
        scores = (x * x[query]).sum(1)
        assert found.pop(query) == sorted(set(range(300)) - {query}, key=lambda k: (-scores[k], k))[:7]
    assert not found


@pytest.mark.parametrize("vocabulary", [language_model.VOCABULARY, 90, 0])
def test_language_scores_equal_a_direct_count(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(language_model, "VOCABULARY", vocabulary)
    texts = [*ODD, prose(1), prose(1), prose(2), prose(1)[:150]]
    docs = table(spark, texts, start=10).distinct()
    words = [(text or "").encode().lower().split() for text in texts]
    single = collections.Counter(itertools.chain(*words))
    pair = collections.Counter(p for row in words for p in itertools.pairwise(row))
    total = sum(single.values())
    scores = {row.doc_id: row.log_score for row in language_model.corpus_scores(docs).collect()}
    for k, row in enumerate(words):
        want = math.log(single[row[0]] / total) if row else 0
        want += sum(math.log(pair[p] / single[p[0]] if pair[p] > 1 else 0.4 * single[p[1]] / total) for p in itertools.pairwise(row))
        assert scores[k + 10] == pytest.approx(want)


def test_benchmark_leaks_with_changed_slots(spark):
    item = "A train leaves Boston at 7 and covers 120 miles before it meets Anna near Denver with 120 crates on board today"
    changed = item.replace("Boston", "Madrid").replace("120", "340").replace("miles", "km")
    texts = [f"{prose(1)}. {item} {prose(2)}", f"{prose(3)}. {changed}. {prose(4)}", prose(5), item[:40], *ODD]
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "xyzzy plugh")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(table(spark, [*texts, "so xyzzy plugh it"]), bench).collect()}
    assert found == {(0, 1), (1, 1), (len(texts), 4)}
    assert decontamination.benchmark_leaks(table(spark, texts), bench.where("false")).count() == 0


def test_benchmark_leaks_with_two_versions_in_one_document(spark):
    item = "A train leaves Boston at 7 and covers 120 miles before it meets Anna near Denver with 130 crates on board today"
    versions = [item.translate(str.maketrans("123", digits)).replace("Boston", a).replace("Anna", b).replace("Denver", c)
                for digits, a, b, c in (("456", "Madrid", "Maria", "Toledo"), ("789", "Lyon", "Claire", "Nantes"))]
    mixed = item.replace("120", "5").replace("130", "6").replace("Boston", "Anna")
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    docs = table(spark, [f"{prose(1)}. {versions[0]}. {prose(2)}. {versions[1]}.", f"{prose(3)}. {mixed[:50]}"])
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()] == [(0, 1)]


def test_benchmark_leaks_with_changed_sentence_openers_and_number_forms(spark):
    items = ["Tom has 5 apples. Sara has 3 apples. Kim has 4 pears. How many fruits do they have together?",
             "a shop sold 120 loaves on monday and 340 rolls on friday, then gave 55 cakes away before it closed for the week"]
    changed = [items[0].replace("Tom", "Ivan").replace("Sara", "Lena").replace("Kim", "Omar"),
               items[1].replace("120", "1,340").replace("340 rolls", "5.5 rolls").replace("55", "2,000.25")]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    docs = table(spark, [f"{prose(k)}. {text} {prose(k + 9)}" for k, text in enumerate(changed)])
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()} == {(0, 0), (1, 1)}


def test_benchmark_items_with_few_plain_words_match_only_themselves(spark):
    items = ["Paris", "42", "12 + 7 = 19", "3 5 7 11 13 17 19 and 23", "What is Rome?"]
    texts = ["She met Tom in the park at 7, 8, 9.", "1 2 3 4 5 6 7 and 8", "What is Oslo?", "so paris it is", "in 42 days", "now 12 + 7 = 19",
             "3, 5, 7, 11, 13, 17, 19 and 23", "what is Rome"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(table(spark, texts), bench).collect()}
    assert found == {(3, 0), (4, 1), (5, 2), (6, 3), (7, 4)}


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "1", "12", "255", "256", ".", "@", "+", "-", " ", "(", "a@b.c", "1.2.3.4", "4111111111111111", "+1 (604) 555-8016", "é"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                        or kind == "card" and 16 <= len(digits) <= 19 and personal_data._luhn(digits)
                        or kind == "phone" and 8 <= len(digits) <= 15):
                    want.append((kind, *m.span()))
        assert personal_data.pattern_spans(text) == want


def test_the_tagger_adds_irregular_forms_and_masking_covers_them(spark):
    rng = random.Random(8)
    texts = []
    for k in range(500):
        found = [f"ab{k}.x@mail{k % 9}.example.com", f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
                 ".".join(str(rng.randint(1, 255)) for _ in range(4)), "4111111111111111"][k % 4]
        texts.append(f"{prose(k, 12)} {found} {prose(k + 900, 12)} version {k % 7}.0 of it")
    docs = table(spark, texts)
    tagger = personal_data.fit_personal_data(docs)
    (spans,) = personal_data.all_spans(["please call (604) 555-8016 today or so"], tagger)
    assert [(kind, exact) for kind, _, _, exact in spans] == [("phone", False)]
    masked = personal_data.mask_personal_data(docs.union(table(spark, ODD, 5000)), tagger).where("doc_id < 500").collect()
    assert not any("555" in row.masked or "@" in row.masked for row in masked)
    assert all("version" in row.masked for row in masked)


@pytest.mark.parametrize("found, whole", [("@ mail.", "christopher.anderson @ mail.org"), ("anderson @ mail.org", "christopher.anderson @ mail.org"),
                                          ("son@ma", "christopher.anderson@mail.org")])
def test_a_tagged_part_grows_to_the_whole_address(found, whole):
    text = f"to {whole}. and more"
    start = text.index(found)
    start, end = personal_data._whole("email", text, start, start + len(found))
    assert text[start:end] == whole


def test_windows_are_decoded_until_no_span_touches_an_edge(monkeypatch):
    """A stand-in for the tagger marks every letter and digit, so one long word is one span."""
    monkeypatch.setattr(personal_data, "best_tags", lambda _, x: ((x >= personal_data.CLASSES - 4) & (x < personal_data.CLASSES - 1)).astype(np.int8))
    for before, after in itertools.product((0, 15, 16, 17, 47, 300), (0, 16, 31, 33, 500)):
        text = " . " * 30 + "a" * before + "7" + "b" * after + " . " * 30
        ((starts, tags),) = personal_data.text_tags({}, [text])
        marked = {start + k for start, row in zip(starts.tolist(), tags, strict=True) for k in range(16, 48) if row[k]}
        assert marked == set(range(90, 91 + before + after))


@pytest.mark.parametrize("fit, add, label", [(toxicity.fit_toxicity, toxicity.add_toxicity, "toxic"),
                                             (quality.fit_quality, quality.add_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, fit, add, label):
    texts = [prose(k, 80) if k % 2 else (prose(k, 40) + " vilescum " * 3 + prose(k, 40)).replace(" ", " | " if label == "quality" else " ")
             for k in range(900)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == int(label == "quality")).cast("int").alias(label))
    scored = add(docs, fit(docs, labels)).join(labels.distinct(), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.97
    unlabelled = add(table(spark, ODD), fit(docs, labels.where("false"))).collect()
    assert {row.score for row in unlabelled} == {0.5}


def test_toxicity_ratios_equal_a_direct_kneser_ney_computation():
    rng = random.Random(12)
    grams = sorted({bytes(rng.choices(b"abc", k=toxicity.ORDER)) for _ in range(150)})
    counts = {side: {gram: rng.choice([0, 0, 1, 2, 9]) for gram in grams} for side in ("toxic", "ordinary")}
    counts["toxic"] = {gram: n or int(not counts["ordinary"][gram]) for gram, n in counts["toxic"].items()}

    def shortened(table):
        """Each shorter n-gram counts the distinct longer ones with a count that end in it."""
        return collections.Counter({gram[1:]: 0 for gram in table}) + collections.Counter(gram[1:] for gram, n in table.items() if n)

    def probability(gram, own, both):
        if len(gram) == toxicity.SHARED:
            return both[gram] / sum(n for other, n in both.items() if other[:-1] == gram[:-1])
        backoff = probability(gram[1:], shortened(own), shortened(both))
        following = [n for other, n in own.items() if other[:-1] == gram[:-1] and n]
        if not following:
            return backoff
        return (max(own.get(gram, 0) - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(following) * backoff) / sum(following)

    both = {gram: counts["toxic"][gram] + counts["ordinary"][gram] for gram in grams}
    want = [math.log(probability(gram, counts["toxic"], both) / probability(gram, counts["ordinary"], both)) for gram in grams]
    codes = np.array([int.from_bytes(gram) for gram in grams], np.uint64)
    toxic, ordinary = (np.array([counts[side][gram] for gram in grams]) for side in ("toxic", "ordinary"))
    assert toxicity.kneser_ney_ratio(codes, toxic, ordinary) == pytest.approx(want)
    table = toxicity.ratio_table(codes, toxic, ordinary)
    assert table[0, toxicity._slots(codes)] == pytest.approx(want, rel=1e-5)
    assert np.isnan(table[0]).sum() == table.shape[1] - len(codes) and not np.isnan(table[1]).any()


def test_urls_follow_the_longest_rule_and_mined_ones(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    urls = ["http://A.example.NET/en/1?x#y", "https://b.net/fr/2", "http://b.net", "no scheme", None, "x://h?://z/en/", "http://planet/en/"]
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls + urls[:1])], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("b.net", "/fr/2", "net/"), 2: ("b.net", "", None),
                   3: ("", "", None), 4: ("", "", None), 5: ("h", "", None), 6: ("planet", "/en/", None), 7: ("a.example.net", "/en/1", "example.net/en/")}


def test_mined_rules_hold_for_nearly_all_urls_that_fit_them(spark):
    """Every .net host is blocked by hand, but only one of many .com hosts is, and that says nothing about the others."""
    urls = [f"http://a{k % 5}.shop.net/deals/{k}" for k in range(60)] + [f"http://bad.com/de/{k}" for k in range(60)]
    urls += [f"http://c{k}.com/en/{k}" for k in range(60)] + ["http://deals.shop.org/deals/1", "http://other.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_rules.judge_urls(pages, [("block", "net", "/"), ("block", "bad.com", "/de/")]).collect()}
    assert {rows[k].verdict for k in range(120)} == {"block"}
    assert {rows[k].verdict for k in range(120, 180)} == {"allow"}
    assert (rows[180].rule, rows[180].verdict) == (None, "block")  # its words are those of the blocked shops


def test_redundant_rules_do_not_count_towards_the_bound(spark, monkeypatch):
    """Blocked URLs that share eight tokens make 255 combinations; the eight single tokens say as much."""
    shared, other = [f"word:{c}" for c in "abcdefgh"], ["host:org"]
    rows = [(shared, "block")] * 30 + [(other, "allow")] * 30
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    monkeypatch.setattr(url_rules, "MOST_RULES", 9)
    assert {tuple(tokens) for tokens, *_ in url_rules.mine_rules(labelled)} == {(token,) for token in shared + other}
    monkeypatch.setattr(url_rules, "MOST_RULES", 8)
    with pytest.raises(ValueError):
        url_rules.mine_rules(labelled)


def test_pipeline_keeps_clean_documents(spark, small):
    docs = corpus_pipeline.run(spark, small)
    assert docs.columns == [*spark.read.parquet(f"{small}/documents.parquet").columns, "token_ids", "n_tokens"]
    assert 100 < docs.count() <= 200


def test_a_corpus_without_labels_passes_the_toxicity_stage(spark, tmp_path):
    docs = table(spark, [*ODD, prose(1)])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.remove_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == docs.count()
