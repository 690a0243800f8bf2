"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, yet a document may be junk in one part and
prose in another.  Each document is therefore a bag of passages.  A passage is
encoded by its character make-up and its repetition; a gated attention layer,
learned from the document labels alone, says how much each passage counts; the
weighted passage representation gives the document's score.

The network is small and is fitted in numpy on a bounded sample of labelled
documents (``FIT_DOCUMENTS``).  Scoring reads every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citeweave.llm.labels import labelled_sample
from citeweave.llm.mapping import map_texts
from citeweave.llm.text_arrays import text_slices, words

PASSAGE_WORDS = 64
FIT_DOCUMENTS = 12_000
FIT_PASSAGES = 64
FOLDS, HELD_OUT = 3, 1
HIDDEN = 16

# Byte classes whose shares describe a passage: lower case, upper case, digits,
# bytes of non-ASCII letters, sentence marks, blanks, line breaks, then single
# symbols that junk repeats, and every other byte.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", None,
            ".,;:?'\"()-", " \t", "\n\r", "!", "|", "#", "$", "%", "&", "*", "<>{}[]", "=_/\\@~^+`"]
BYTE_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _k, _members in enumerate(_CLASSES):
    BYTE_CLASS[[ord(c) for c in _members] if _members else np.arange(128, 256)] = _k
CLASS_COUNT = len(_CLASSES) + 1
FEATURES = CLASS_COUNT + 5


def passage_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, passage features, passage bounds of each row).

    A passage is ``PASSAGE_WORDS`` words; the last one of a text may be
    shorter.  A text without words is one passage of zeros.
    """
    for first, data, offsets in text_slices(texts):
        hashes, starts, ends, bounds = words(data, offsets)
        counts = np.diff(bounds)
        passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
        rows = np.concatenate([[0], np.cumsum(passages)])
        inner = np.arange(rows[-1]) - np.repeat(rows[:-1], passages)
        head = np.minimum(np.repeat(bounds[:-1], passages) + inner * PASSAGE_WORDS, len(hashes))
        tail = np.minimum(head + PASSAGE_WORDS, np.repeat(bounds[1:], passages))
        size = tail - head
        full = size > 0
        features = np.zeros((rows[-1], FEATURES), np.float32)
        if full.any():
            # Bytes up to the next passage belong to this one.
            left = starts[head[full]]
            passage = np.repeat(np.flatnonzero(full), np.diff(np.append(left, len(data))))
            cells = passage * CLASS_COUNT + BYTE_CLASS[data[left[0]:]]
            shares = np.bincount(cells, minlength=rows[-1] * CLASS_COUNT).reshape(-1, CLASS_COUNT)
            features[:, :CLASS_COUNT] = shares / np.maximum(shares.sum(1, keepdims=True), 1)
            word_passage = np.repeat(np.arange(rows[-1]), size)
            same = np.zeros(len(hashes), bool)
            same[1:] = (hashes[1:] == hashes[:-1]) & (word_passage[1:] == word_passage[:-1])
            order = np.lexsort((hashes, word_passage))
            repeated = np.zeros(len(hashes), bool)
            repeated[1:] = (hashes[order][1:] == hashes[order][:-1]) & (word_passage[1:] == word_passage[:-1])
            length = ends - starts
            some = np.maximum(size, 1)
            for k, values in enumerate([same, repeated, length / 16, (length / 16) ** 2]):
                features[:, CLASS_COUNT + k] = np.bincount(word_passage, values, rows[-1]) / some
            features[:, CLASS_COUNT + 4] = np.log1p(size) / 4
        yield first, features, rows


def _forward(p: dict, x: np.ndarray, rows: np.ndarray) -> dict:
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    h = np.tanh(x @ p["encode"] + p["encode_bias"])
    t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    e = np.exp(np.clip((t * g) @ p["attend"], -30, 30))
    weight = e / np.add.reduceat(e, rows[:-1])[owner]
    bag = np.add.reduceat(weight[:, None] * h, rows[:-1])
    score = 1 / (1 + np.exp(-np.clip(bag @ p["out"] + p["out_bias"], -30, 30)))
    return {"owner": owner, "h": h, "t": t, "g": g, "weight": weight, "bag": bag, "score": score}


def _gradient(p: dict, x: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> dict:
    f = _forward(p, x, rows)
    error = (f["score"] - labels) / len(labels)
    d_bag = error[:, None] * p["out"]
    d_h = f["weight"][:, None] * d_bag[f["owner"]]
    d_weight = (f["h"] * d_bag[f["owner"]]).sum(1)
    mean = np.add.reduceat(f["weight"] * d_weight, rows[:-1])[f["owner"]]
    d_e = f["weight"] * (d_weight - mean)
    d_t = d_e[:, None] * p["attend"] * f["g"] * (1 - f["t"] ** 2)
    d_g = d_e[:, None] * p["attend"] * f["t"] * f["g"] * (1 - f["g"])
    d_h = (d_h + d_t @ p["tanh"].T + d_g @ p["gate"].T) * (1 - f["h"] ** 2)
    return {"encode": x.T @ d_h, "encode_bias": d_h.sum(0), "tanh": f["h"].T @ d_t, "gate": f["h"].T @ d_g,
            "attend": (f["t"] * f["g"]).T @ d_e, "out": f["bag"].T @ error, "out_bias": error.sum()}


def fit_attention(x: np.ndarray, rows: np.ndarray, labels: np.ndarray, epochs: int = 12,
                  batch: int = 128, rate: float = 0.01, seed: int = 7) -> dict:
    """Learn encoder, gated attention and output from bag labels, by Adam."""
    rng = np.random.default_rng(seed)
    centre, scale = x.mean(0), x.std(0) + 0.02
    x = (x - centre) / scale
    shape = {"encode": (x.shape[1], HIDDEN), "encode_bias": HIDDEN, "tanh": (HIDDEN, HIDDEN),
             "gate": (HIDDEN, HIDDEN), "attend": HIDDEN, "out": HIDDEN, "out_bias": ()}
    p = {k: rng.normal(0, 0.3, s) * (not k.endswith("bias")) for k, s in shape.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            size = rows[chosen + 1] - rows[chosen]
            bounds = np.concatenate([[0], np.cumsum(size)])
            picked = np.arange(bounds[-1]) + np.repeat(rows[chosen] - bounds[:-1], size)
            step += 1
            for k, g in _gradient(p, x[picked], bounds, labels[chosen]).items():
                g = g + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                p[k] = p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return p | {"centre": centre, "scale": scale}


def attention_scores(model: dict, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return _forward(model, (x - model["centre"]) / model["scale"], rows)["score"]


def _fit_bags(texts: pa.Array) -> list:
    """Passage features of each text as bytes, at most ``FIT_PASSAGES`` spread over the text."""
    bags = []
    for _, x, rows in passage_features(texts):
        for start, end in zip(rows[:-1], rows[1:], strict=True):
            picked = np.unique(np.linspace(start, end - 1, min(end - start, FIT_PASSAGES)).astype(int))
            bags.append(x[picked].tobytes())
    return [pa.array(bags, pa.binary())]


def fit_quality(documents: DataFrame, labels: DataFrame) -> dict | None:
    """The attention network, learned from labelled documents outside the held-out fold; None without both labels."""
    sample = labelled_sample(documents, labels, "quality", FOLDS, HELD_OUT, FIT_DOCUMENTS)
    bags = map_texts(sample, _fit_bags, "bag binary").select("doc_id", "label", "bag").toArrow().to_pandas()
    if bags.label.nunique() < 2:
        return None
    bags = bags.sort_values("doc_id", kind="stable")
    parts = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag in bags.bag]
    rows = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
    return fit_attention(np.concatenate(parts).astype(float), rows, bags.label.to_numpy())


def add_quality(documents: DataFrame, model: dict | None, column: str = "score") -> DataFrame:
    """``documents`` with the probability that each whole text is of good quality.

    Null and empty texts are one passage without words.  Without a model every
    score is 0.5.
    """
    def score(texts: pa.Array) -> list:
        if model is None:
            return [np.full(len(texts), 0.5)]
        return [np.concatenate([attention_scores(model, x, rows) for _, x, rows in passage_features(texts)])]

    return map_texts(documents, score, f"{column} double")
