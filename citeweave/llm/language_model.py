"""Stupid-backoff language-model scores of documents against the whole corpus.

Word pairs are counted over all documents into tables partitioned by hash.  The
pairs of each document are dealt to the same partitions and meet their counts
there, and the log scores are summed per document.  A pair that the corpus
holds fewer than ``LEAST`` times backs off to ``BACKOFF`` times the share of its
second word, so text that only its own document contains earns nothing.

Pairs travel packed: one row holds all pairs of one batch of documents that go
to one partition.  The counts of the ``VOCABULARY`` most frequent words are
broadcast, and the ``HEAD_PAIRS`` most frequent pairs are scored where the
documents are read, so no pair is frequent enough to crowd a partition.

Every other word keeps its own count too.  Pairs that hold such a word are
counted by the hashes of both words and joined to the table of all word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.labels import most_frequent
from citeweave.llm.text_arrays import mix, text_slices, words
from citeweave.session import materialize

VOCABULARY = 1 << 20
HEAD_PAIRS = 1 << 16
LEAST = 2
BACKOFF = 0.4
DOCUMENTS_A_PART = 4_000
PIECE_BYTES = 12 << 20
_ID_BITS = np.uint64(21)
_INDEX_BITS = 20
_INDEX_SHIFT = np.uint64(64 - _INDEX_BITS)
_COUNTS = "part int, kind int, pairs binary, amounts binary, docs binary"


def _batch_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, row of each word) of a whole batch."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, data, offsets in text_slices(texts):
        found, _, _, bounds = words(data, offsets)
        hashes.append(found)
        rows.append(first + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)))
    return np.concatenate(hashes), np.concatenate(rows)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same (doc_id, text) rows in batches of about ``PIECE_BYTES`` of text, which bounds a task's memory."""
    for batch in batches:
        for first, _, offsets in text_slices(batch.column(1), PIECE_BYTES):
            yield batch.slice(first, len(offsets) - 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _pieces(batches):
        found, counts = np.unique(_batch_words(batch.column(1))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _first_places(vocabulary: np.ndarray) -> np.ndarray:
    """Where the words with each value of the leading ``_INDEX_BITS`` begin in the sorted vocabulary."""
    return np.searchsorted(vocabulary >> _INDEX_SHIFT, np.arange(1 << _INDEX_BITS, dtype=np.uint64)).astype(np.int32)


def _word_ids(hashes: np.ndarray, vocabulary: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary, or its length for all other words.

    Hashes are spread evenly, so each is a few steps from the first place of its
    leading bits.  That takes a tenth of the time of a binary search.
    """
    ended = np.append(vocabulary, np.uint64((1 << 64) - 1))
    place = first[hashes >> _INDEX_SHIFT].astype(np.int64)
    left = np.flatnonzero(ended[place] < hashes)
    while len(left):
        place[left] += 1
        left = left[ended[place[left]] < hashes[left]]
    return np.where(ended[place] == hashes, place, len(vocabulary))


def _follows(rows: np.ndarray) -> np.ndarray:
    """Whether a word before it is in its text."""
    follows = np.zeros(len(rows), bool)
    follows[1:] = rows[1:] == rows[:-1]
    return follows


def _frequent(ids: np.ndarray, follows: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Whether a word, and the one before it in its text, are in the vocabulary."""
    known = ids < len(vocabulary)
    known[1:] &= known[:-1] | ~follows[1:]
    return known


def _pairs(texts: pa.Array, vocabulary: np.ndarray,
           first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word ids, row of each word, whether a word before it is in its text, whether both are frequent, pair codes)."""
    hashes, rows = _batch_words(texts)
    ids = _word_ids(hashes, vocabulary, first)
    follows = _follows(rows)
    codes = np.zeros(len(ids), np.uint64)
    codes[1:] = (ids[:-1].astype(np.uint64) << _ID_BITS) | ids[1:].astype(np.uint64)
    return ids, rows, follows, _frequent(ids, follows, vocabulary), codes


def _packed(parts: int, kind: int, pairs: np.ndarray, amounts: np.ndarray, docs: np.ndarray | None) -> pa.RecordBatch:
    """One row per partition with its pairs and what belongs to them."""
    part = (mix(pairs) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    pairs, amounts = pairs[order], amounts[order]
    rows = [k for k in range(parts) if bounds[k] < bounds[k + 1]]
    piece = [slice(bounds[k], bounds[k + 1]) for k in rows]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), pa.array([kind] * len(rows), pa.int32()),
         pa.array([pairs[s].tobytes() for s in piece], pa.binary()), pa.array([amounts[s].tobytes() for s in piece], pa.binary()),
         pa.array([None if docs is None else docs.tobytes()] * len(rows), pa.binary())],
        names=["part", "kind", "pairs", "amounts", "docs"])


def _merged_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each partition's pairs, from rows in order of partition; pairs below ``LEAST`` are left out."""
    def total(part: int, pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(pairs, return_inverse=True)
        return found, np.bincount(place, counts, len(found)).astype(np.uint64)

    def row() -> pa.RecordBatch:
        found, counts = total(now, np.concatenate(held[0]), np.concatenate(held[1]))
        keep = counts >= LEAST
        return pa.RecordBatch.from_arrays(
            [pa.array([now], pa.int32()), pa.array([0], pa.int32()), pa.array([found[keep].tobytes()], pa.binary()),
             pa.array([counts[keep].tobytes()], pa.binary()), pa.array([None], pa.binary())],
            names=["part", "kind", "pairs", "amounts", "docs"])

    now, held = None, ([], [])
    for batch in batches:
        for k in range(batch.num_rows):
            part = batch.column(0)[k].as_py()
            if part != now:
                if held[0]:
                    yield row()
                now, held = part, ([], [])
            held[0].append(np.frombuffer(batch.column(2)[k].as_buffer(), np.uint64))
            held[1].append(np.frombuffer(batch.column(3)[k].as_buffer(), np.uint64))
            if len(held[0]) == 64:  # add up as they come
                found, counts = total(part, np.concatenate(held[0]), np.concatenate(held[1]))
                held = ([found], [counts])
    if held[0]:
        yield row()


def _head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            pairs = np.frombuffer(batch.column(0)[k].as_buffer(), np.int64)
            counts = np.frombuffer(batch.column(1)[k].as_buffer(), np.int64)
            top = np.argsort(-counts, kind="stable")[:HEAD_PAIRS]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[top]), pa.array(counts[top])], names=["pair", "n"])


def _looked_up(pairs: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(pairs))
    place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    return np.where(known[place] == pairs, counts[place], 0)


def _rare_scores(texts: DataFrame, counted: DataFrame, vocabulary, total: int) -> DataFrame:
    """(doc_id, log_score) of each word that is not in the vocabulary or follows one that is not.

    Such a pair is no more frequent than its rarer word, so no key is hot.
    """
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first, singles = vocabulary.value
        for batch in _pieces(batches):
            hashes, rows = _batch_words(batch.column(1))
            ids, follows = _word_ids(hashes, known, first), _follows(rows)
            at = np.flatnonzero(~_frequent(ids, follows, known))
            counts = np.where(ids < len(known), singles[ids], 0).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[at])), pa.array(hashes[at - 1].view(np.int64), mask=~follows[at]),
                 pa.array(hashes[at].view(np.int64)), pa.array(counts[at - 1]), pa.array(counts[at])],
                names=["doc_id", "before", "word", "before_n", "word_n"])

    pairs = (texts.mapInArrow(rare, "doc_id long, before long, word long, before_n long, word_n long")
             .withColumn("n", F.count("*").over(Window.partitionBy("before", "word"))).where("doc_id is not null"))
    seen = F.col("before").isNotNull() & (F.col("n") >= LEAST)
    # One count is needed: of the word before a known pair, else of the word itself.  If the vocabulary has it,
    # the other word is the rare one, and serves as the key all the same.
    pairs = (pairs.withColumn("seen", seen).withColumn("known", F.when(seen, F.col("before_n")).otherwise(F.col("word_n")))
             .withColumn("rare", F.when(F.col("seen") == (F.col("known") == 0), F.col("before")).otherwise(F.col("word"))))
    single = F.when(F.col("known") > 0, F.col("known")).otherwise(F.col("single"))
    score = (F.when(F.col("seen"), F.log(F.col("n") / single)).when(F.col("before").isNull(), F.log(single / total))
             .otherwise(F.log(BACKOFF * single / total)))
    return (pairs.join(counted.select(F.col("word").alias("rare"), F.col("n").alias("single")), "rare")
            .select("doc_id", score.alias("log_score")))


def corpus_scores(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score): words of each text and the sum of their log stupid-backoff scores.

    Counts cover all of ``documents``.  A null or empty text has no words and a
    score of 0.  Rows without a doc_id are counted but not returned; rows that
    share one are scored together.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = max(16, -(-documents.count() // DOCUMENTS_A_PART))
    counted = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "word-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = most_frequent(counted, "n", VOCABULARY).toArrow().to_pandas()
    hashes = frequent.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    singles = np.append(frequent.n.to_numpy(np.int64)[order], 1).astype(np.float64)  # the last place is never scored
    vocabulary = context.broadcast((hashes[order], _first_places(hashes[order]), singles))

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            _, _, follows, frequent, codes = _pairs(batch.column(1), *vocabulary.value[:2])
            found, counts = np.unique(codes[follows & frequent], return_counts=True)
            yield _packed(parts, 0, found, counts.astype(np.uint64), None)

    def by_part(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(parts, "part").sortWithinPartitions("part", "kind")

    table = materialize(by_part(texts.mapInArrow(pair_counts, _COUNTS)).mapInArrow(_merged_counts, _COUNTS), "pair-counts")
    top = most_frequent(table.select("pairs", "amounts").mapInArrow(_head, "pair long, n long"), "n", HEAD_PAIRS)
    top = top.toArrow().to_pandas().sort_values("pair")
    head = context.broadcast((top.pair.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.float64)))

    def backed_off(ids: np.ndarray) -> np.ndarray:
        return np.log(BACKOFF * vocabulary.value[2][ids] / total)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs to look up, and (kind 2) what is known at once: word counts, first words and frequent pairs."""
        singles = vocabulary.value[2]
        for batch in _pieces(batches):
            ids, rows, follows, frequent, codes = _pairs(batch.column(1), *vocabulary.value[:2])
            docs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            seen = np.where(follows, _looked_up(codes, *head.value), 0)
            before = np.concatenate([ids[:1], ids[:-1]])
            scores = np.where(follows, np.log(np.maximum(seen, 1) / singles[before]), np.log(singles[ids] / max(total, 1)))
            ready = frequent & (~follows | (seen > 0))
            wanted = frequent & ~ready
            sums = np.stack([np.bincount(rows, minlength=len(docs)).astype(np.float64),
                             np.bincount(rows[ready], scores[ready], len(docs))])
            part = int(mix(docs[:1].view(np.uint64)).sum() % np.uint64(parts))  # any will do, but not one for all batches
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([2], pa.int32()), pa.array([b""], pa.binary()),
                                              pa.array([sums.tobytes()], pa.binary()), pa.array([docs.tobytes()], pa.binary())],
                                             names=["part", "kind", "pairs", "amounts", "docs"])
            yield _packed(parts, 1, codes[wanted], rows[wanted].astype(np.uint16 if len(docs) <= 65536 else np.uint32), docs)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums per document, packed as they were asked; a partition's counts come before the pairs that ask for them."""
        part, known, counts = None, np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            for k in range(batch.num_rows):
                now, kind = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                pairs, amounts = (np.frombuffer(batch.column(c)[k].as_py(), t) for c, t in ((2, np.uint64), (3, np.uint8)))
                if now != part:
                    part, known, counts = now, np.zeros(0, np.uint64), np.zeros(0)
                if kind == 0:
                    known, counts = pairs, amounts.view(np.uint64).astype(np.float64)
                    continue
                ids_of_docs = batch.column(4)[k].as_py()
                docs = np.frombuffer(ids_of_docs, np.int64)
                if kind == 2:
                    found = amounts.view(np.float64).reshape(2, -1)
                else:
                    rows = amounts.view(np.uint16 if len(docs) <= 65536 else np.uint32)
                    seen = _looked_up(pairs, known, counts)
                    before, ids = (pairs >> _ID_BITS).astype(np.int64), (pairs & np.uint64((1 << 21) - 1)).astype(np.int64)
                    scores = np.where(seen > 0, np.log(np.maximum(seen, 1) / vocabulary.value[2][before]), backed_off(ids))
                    found = np.stack([np.zeros(len(docs)), np.bincount(rows, scores, len(docs))])
                yield pa.RecordBatch.from_arrays([pa.array([ids_of_docs], pa.binary()), pa.array([found.tobytes()], pa.binary())],
                                                 names=["docs", "sums"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the answers for each batch of documents, which lie next to each other."""
        def rows() -> pa.RecordBatch:
            size, scores = total_of.reshape(2, -1)
            return pa.RecordBatch.from_arrays([pa.array(np.frombuffer(now, np.int64)), pa.array(size.astype(np.int64)),
                                               pa.array(scores)], names=["doc_id", "n_words", "log_score"])
        now, total_of = None, np.zeros(0)
        for batch in batches:
            for k in range(batch.num_rows):
                docs, sums = batch.column(0)[k].as_py(), np.frombuffer(batch.column(1)[k].as_py())
                if docs != now:
                    if now is not None:
                        yield rows()
                    now, total_of = docs, np.zeros(len(sums))
                total_of = total_of + sums
        if now is not None:
            yield rows()

    asking = texts.where("doc_id is not null").mapInArrow(asked, _COUNTS)
    answers = by_part(table.union(asking)).mapInArrow(answered, "docs binary, sums binary")
    scores = (answers.repartition("docs").sortWithinPartitions("docs")
              .mapInArrow(summed, "doc_id long, n_words long, log_score double"))
    if int(frequent.n.sum()) < total:
        others = counted.where(F.col("n") < int(frequent.n.min())) if len(frequent) else counted
        rare = _rare_scores(texts, others, vocabulary, total)
        scores = scores.union(rare.select("doc_id", F.lit(0).cast("long"), "log_score"))
    return scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
