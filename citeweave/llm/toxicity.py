"""Toxicity by two class-conditional Kneser-Ney character models.

One model is counted on toxic documents and one on ordinary ones.  Each backs
off to its own shorter n-grams, and both at last to the same shortest ones, so a
rare expression is judged by the company its letters keep.  An n-gram that the
models do not hold is judged by its last bytes.  A document's evidence is the
difference of the two log-likelihoods, normalised by length, over the whole text
and over its most suspicious passages: a few insults in a very long document
count as much as in a short one.

Counts are of documents, not occurrences, so one document that repeats itself
weighs no more than any other.  The models are fitted on at most
``FIT_DOCUMENTS`` labelled documents and hold at most ``MODEL_GRAMS`` n-grams,
which bounds what is broadcast.  Scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.labels import labelled_sample, most_frequent
from citeweave.llm.mapping import map_texts
from citeweave.llm.text_arrays import byte_grams, text_slices
from citeweave.session import materialize

ORDER = 6
SHARED = 2  # bytes of the n-grams that both classes back off to
DISCOUNT = 0.75
FIT_DOCUMENTS = 20_000
MODEL_GRAMS = 1 << 20
RARE = 3  # n-grams in fewer counted documents are judged like unseen ones
WINDOWS = (8, 16, 32)
UNSEEN = 4  # bytes by which an n-gram is judged that the models do not hold
SLOT_BITS = 22
FOLDS, HELD_OUT = 5, 0


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of (label, text) rows, in how many toxic and ordinary documents each n-gram occurs."""
    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_slices(batch.column(1), 8 << 20):
            grams, whole = byte_grams(data, offsets, ORDER)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(grams)][whole]
            grams = grams[whole]
            once = np.unique(_slots(grams) * np.uint64(len(offsets)) + row.astype(np.uint64), return_index=True)[1]
            toxic = labels[first + row[once]] == 1
            found, place = np.unique(grams[once], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.bincount(place, toxic, len(found)).astype(np.int64)),
                 pa.array(np.bincount(place, ~toxic, len(found)).astype(np.int64))],
                names=["gram", "toxic", "ordinary"])


def likelihood(grams: np.ndarray, counts: np.ndarray, both: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Kneser-Ney p(last byte | bytes before it) of one class, for distinct n-grams of ``order`` bytes.

    ``counts`` are the class's, ``both`` those of both classes.  A shorter
    n-gram counts the distinct longer ones that end in it.  The class backs
    off to its own shorter n-grams and at last to those of ``SHARED`` bytes,
    which are counted over both classes.
    """
    counts = both if order == SHARED else counts
    context = np.unique(grams >> np.uint64(8), return_inverse=True)[1]
    total, kinds = np.bincount(context, counts)[context], np.bincount(context, counts > 0)[context]
    if order == SHARED:
        return counts / total
    shorter, place = np.unique(grams & np.uint64((1 << 8 * (order - 1)) - 1), return_inverse=True)
    backoff = likelihood(shorter, np.bincount(place, counts > 0), np.bincount(place, both > 0), order - 1)[place]
    return np.where(total > 0, (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * backoff) / np.maximum(total, 1), backoff)


def kneser_ney_ratio(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log p(last byte | bytes before it) in toxic text minus the same in ordinary text."""
    both = toxic + ordinary
    return np.log(likelihood(grams, toxic, both, order) / likelihood(grams, ordinary, both, order))


def ratio_table(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log ratios by slot: n-grams of ``ORDER`` bytes in the first row (NaN where none is known), of ``UNSEEN`` bytes in the second."""
    table = np.full((2, 1 << SLOT_BITS), np.nan, np.float32)
    if len(grams):
        table[0, _slots(grams)] = kneser_ney_ratio(grams, toxic, ordinary)  # of two n-grams in one slot, the more frequent stays
        for order in range(ORDER - 1, UNSEEN - 1, -1):
            grams, place = np.unique(grams & np.uint64((1 << 8 * order) - 1), return_inverse=True)
            toxic, ordinary = np.bincount(place, toxic > 0), np.bincount(place, ordinary > 0)
        table[1, _slots(grams)] = kneser_ney_ratio(grams, toxic, ordinary, UNSEEN)
    table[1] = np.nan_to_num(table[1])
    return table


def evidence(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Length-normalised log-likelihood differences of each text: of its highest windows, and of the whole."""
    parts = []
    for _, data, offsets in text_slices(texts):
        start, end = offsets[:-1], offsets[1:]
        grams, whole = byte_grams(data, offsets, ORDER)
        total = np.zeros(len(data) + max(WINDOWS) + 2)
        known = ratios[0, _slots(grams)]
        unseen = np.flatnonzero(np.isnan(known))
        known[unseen] = ratios[1, _slots(grams[unseen] & np.uint64((1 << 8 * UNSEEN) - 1))]
        total[1:len(grams) + 1] = np.cumsum(np.where(whole, known, 0))
        total[len(grams) + 1:] = total[len(grams)]
        columns = []
        for width in WINDOWS:
            sums = total[width:width + len(data) + 1] - total[:len(data) + 1]
            for back in range(1, width):  # windows that would run into the next text
                sums[(end - back)[end - back > start]] = -np.inf
            sums[start] = np.where(end > start, total[np.minimum(start + width, end)] - total[start], 0)
            columns.append(np.where(end > start, np.maximum.reduceat(sums, start), 0) / width)
        columns.append((total[end] - total[start]) / np.maximum(end - start, 1))
        parts.append(np.stack(columns, 1))
    return np.concatenate(parts) if parts else np.zeros((0, len(WINDOWS) + 1))


def fit_logistic(x: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + 0.01 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(log-ratio table, weights of the evidence) learned from labelled documents outside the held-out fold.

    Three quarters of the sample are counted; the rest, which the counts have
    not seen, sets the weights.  Without labels every score is 0.5.
    """
    sample = materialize(labelled_sample(documents, labels, "toxic", FOLDS, HELD_OUT, FIT_DOCUMENTS), "toxic-sample")
    counted = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) > 0
    counts = (sample.where(counted).select("label", "text")
              .mapInArrow(document_counts, "gram long, toxic long, ordinary long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
              .withColumn("n", F.col("toxic") + F.col("ordinary")).where(F.col("n") >= RARE))
    counts = most_frequent(materialize(counts, "toxic-counts"), "n", MODEL_GRAMS).toArrow().to_pandas().sort_values(["n", "gram"])
    ratios = ratio_table(counts.gram.to_numpy().view(np.uint64), counts.toxic.to_numpy(), counts.ordinary.to_numpy())
    shared = documents.sparkSession.sparkContext.broadcast(ratios)
    seen = map_texts(sample.where(~counted), lambda texts: [list(evidence(texts, shared.value))],
                     "evidence array<double>").select("label", "evidence").toArrow().to_pandas()
    if seen.label.nunique() < 2:
        return ratios, np.zeros(len(WINDOWS) + 2)
    return ratios, fit_logistic(np.stack(seen.evidence), seen.label.to_numpy())


def add_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray], column: str = "score") -> DataFrame:
    """``documents`` with the probability that each whole text is toxic.  Null and empty texts are scored as empty."""
    ratios, weights = model
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def score(texts: pa.Array) -> list:
        x = evidence(texts, shared.value) @ weights[:-1] + weights[-1]
        return [1 / (1 + np.exp(-np.clip(x, -30, 30)))]

    return map_texts(documents, score, f"{column} double")
