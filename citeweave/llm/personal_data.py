"""Personal data in whole texts: strict patterns, and a recurrent tagger that adds what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their regular forms.  A character-level bidirectional LSTM with CRF
transitions learns from such spans, some of them rewritten with other
separators, and finds further ones in irregular forms.  It reads overlapping
windows; where two windows cover a character, the one that sees more of its
surroundings decides, and spans are then read off the whole text.

Each kind of personal data holds a digit or an at sign, so windows without one
hold none and are not run through the network.  The tagger is trained in numpy
on windows of at most ``FIT_DOCUMENTS`` documents.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.mapping import map_texts

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE = 64, 32
HIDDEN = 16
FIT_DOCUMENTS = 3_000
FIT_WINDOWS = 2_048
TEXT_WINDOWS = 8

_SYMBOLS = "@.+-() ,:/=_%\"#\n'"
CLASSES = len(_SYMBOLS) + 5  # then padding, digit, lower case, upper case, any other character
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: what follows the run decides for all of it.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and then start; the leftmost match of a kind wins, without retries."""
    spans: list[Span] = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                                                   for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return spans


def character_classes(text: str) -> np.ndarray:
    """One small number per character: what the tagger sees of it."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(128, CLASSES - 1, np.int8)
    table[48:58], table[97:123], table[65:91] = CLASSES - 4, CLASSES - 3, CLASSES - 2
    table[[ord(c) for c in _SYMBOLS]] = np.arange(len(_SYMBOLS))
    return np.where(codes < 128, table[np.minimum(codes, 127)], CLASSES - 1)


PADDING = CLASSES - 5


def text_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(starts, classes) of the overlapping windows of a text that hold a digit or an at sign."""
    classes = character_classes(text)
    hints = np.flatnonzero((classes == CLASSES - 4) | (classes == 0))
    starts = np.unique(np.concatenate([hints // STRIDE, hints // STRIDE - 1])) * STRIDE
    return starts, classes_at(classes, starts)


def classes_at(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The window of character classes at each start, padded beyond the text."""
    padded = np.concatenate([np.full(STRIDE, PADDING), classes, np.full(WINDOW + STRIDE, PADDING)]).astype(np.int8)
    return padded[starts[:, None] + STRIDE + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _recur(p: dict, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states of both directions, (2, windows, places, hidden); the second reads from the right."""
    both = np.stack([x, x[:, ::-1]])
    inputs = np.stack([p["input"][0][both[0]], p["input"][1][both[1]]])
    h = c = np.zeros((2, len(x), HIDDEN), inputs.dtype)
    states, steps = np.empty((2, *x.shape, HIDDEN), inputs.dtype), []
    for t in range(x.shape[1]):
        z = inputs[:, :, t] + h @ p["recur"]
        gates = _sigmoid(z[..., :3 * HIDDEN])
        i, f, o = np.split(gates, 3, axis=-1)
        g = np.tanh(z[..., 3 * HIDDEN:])
        before, last = c, h
        c = f * c + i * g
        h = o * np.tanh(c)
        states[:, :, t] = h
        if keep:
            steps.append((i, f, o, g, before, c, last))
    return states, steps


def emissions(p: dict, x: np.ndarray) -> np.ndarray:
    states, _ = _recur(p, x)
    return states[0] @ p["out"][0] + states[1][:, ::-1] @ p["out"][1] + p["bias"]


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _gradient(p: dict, x: np.ndarray, tags: np.ndarray) -> dict:
    """Gradient of the CRF's negative log-likelihood, back through both LSTMs."""
    states, steps = _recur(p, x, keep=True)
    scores = states[0] @ p["out"][0] + states[1][:, ::-1] @ p["out"][1] + p["bias"]
    n, length, kinds = scores.shape
    left, right = np.zeros_like(scores), np.zeros_like(scores)
    left[:, 0] = scores[:, 0]
    for t in range(1, length):
        left[:, t] = _logsumexp(left[:, t - 1, :, None] + p["move"], 1) + scores[:, t]
        right[:, -t - 1] = _logsumexp((right[:, -t] + scores[:, -t])[:, None] + p["move"], 2)
    total = _logsumexp(left[:, -1], 1)
    d_scores = np.exp(left + right - total[:, None, None])
    pairs = np.exp(left[:, :-1, :, None] + p["move"] + (right + scores)[:, 1:, None] - total[:, None, None, None])
    d_move = pairs.sum((0, 1))
    np.subtract.at(d_move, (tags[:, :-1], tags[:, 1:]), 1)
    d_scores -= np.eye(kinds)[tags]
    d_scores, d_move = d_scores / n, d_move / n
    grad = {"move": d_move, "bias": d_scores.sum((0, 1)),
            "out": np.stack([np.einsum("nth,ntk->hk", states[0], d_scores),
                             np.einsum("nth,ntk->hk", states[1][:, ::-1], d_scores)])}
    d_states = np.stack([d_scores @ p["out"][0].T, (d_scores @ p["out"][1].T)[:, ::-1]])
    d_input, d_recur = np.zeros_like(p["input"]), np.zeros_like(p["recur"])
    d_h = d_c = np.zeros((2, n, HIDDEN))
    both = np.stack([x, x[:, ::-1]])
    for t in reversed(range(length)):
        i, f, o, g, before, c, last = steps[t]
        squashed = np.tanh(c)
        d_h = d_h + d_states[:, :, t]
        d_c = d_c + d_h * o * (1 - squashed ** 2)
        d_z = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o),
                              d_c * i * (1 - g ** 2)], -1)
        d_recur += last.transpose(0, 2, 1) @ d_z
        for way in range(2):
            d_input[way] += np.eye(CLASSES)[both[way, :, t]].T @ d_z[way]
        d_h = d_z @ p["recur"].transpose(0, 2, 1)
        d_c = d_c * f
    return grad | {"input": d_input, "recur": d_recur}


def fit_tagger(x: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.02) -> dict:
    """Train the tagger on windows of character classes and their tags (0: none, then ``KINDS``), by Adam."""
    rng = np.random.default_rng(11)
    kinds = len(KINDS) + 1
    shape = {"input": (2, CLASSES, 4 * HIDDEN), "recur": (2, HIDDEN, 4 * HIDDEN), "out": (2, HIDDEN, kinds),
             "bias": (kinds,), "move": (kinds, kinds)}
    p = {k: rng.normal(0, 0.2, s) for k, s in shape.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            step += 1
            chosen = order[start:start + batch]
            for k, g in _gradient(p, x[chosen], tags[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in p.items()}


def best_tags(p: dict, x: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence of each window (Viterbi)."""
    scores = emissions(p, x)
    back = np.zeros(scores.shape, np.int8)
    best = scores[:, 0]
    for t in range(1, scores.shape[1]):
        step = best[:, :, None] + p["move"]
        back[:, t] = step.argmax(1)
        best = step.max(1) + scores[:, t]
    tags = np.zeros(scores.shape[:2], np.int8)
    tags[:, -1] = best.argmax(1)
    for t in range(scores.shape[1] - 1, 0, -1):
        tags[:, t - 1] = back[np.arange(len(x)), t, tags[:, t]]
    return tags


def _plausible(kind: str, found: str) -> bool:
    """Whether a tagged stretch holds what its kind cannot do without."""
    digits = sum("0" <= c <= "9" for c in found)
    if kind == "email":
        return bool(re.fullmatch(r"\S+ ?@ ?\S+\.\S+", found))
    if kind == "ip":
        return bool(re.fullmatch(r"[0-9]{1,3}(\D{1,3}[0-9]{1,3}){3}", found))
    if kind == "card":
        return 13 <= digits <= 19 and _luhn(re.sub("[^0-9]", "", found))
    return 8 <= digits <= 15 and not re.search(r"[^\W\d_]", found)


def _whole(kind: str, text: str, start: int, end: int) -> tuple[int, int]:
    """A tagged stretch grown to the whole address or number, of which the rest would stay in the text."""
    inner = _DIGITS
    at = text.find("@", start, end) if kind == "email" else -1
    if at >= 0:
        inner, gap = _LOCAL, int(text[at - 1:at] == text[at + 1:at + 2] == " ")  # a blank on both sides or none
        start, end = max(at - gap, 0), max(end, at + 1 + gap)
    while 0 < start and text[start - 1] in inner:
        start -= 1
    while end < len(text) and text[end] in inner:
        end += 1
    return start, start + len(text[start:end].rstrip(".-"))


def text_tags(tagger: dict, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(starts, tags) of the windows of each text that hold a digit or an at sign, and of all that their spans reach into.

    Only a window's middle half counts.  Where a span touches the edge of what
    is decoded, the next window is decoded too, until no span touches an edge.
    """
    quarter = (WINDOW - STRIDE) // 2
    known: list[dict[int, np.ndarray]] = [{} for _ in texts]
    pending = dict(enumerate(map(text_windows, texts)))
    while pending:
        x = np.concatenate([windows for _, windows in pending.values()])
        tags = iter(np.concatenate([best_tags(tagger, x[k:k + 2048]) for k in range(0, len(x), 2048)]) if len(x) else [])
        following = {}
        for k, (starts, _) in pending.items():
            fresh = {int(start): next(tags) for start in starts}
            known[k] |= fresh
            touched = {start + side for start, row in fresh.items()
                       for side, edge in ((-STRIDE, quarter), (STRIDE, quarter + STRIDE - 1)) if row[edge]}
            more = sorted(start for start in touched if start not in known[k] and -STRIDE <= start < len(texts[k]))
            if more:
                following[k] = np.array(more), classes_at(character_classes(texts[k]), np.array(more))
        pending = following
    return [(np.array(sorted(found), np.int64), np.array([found[start] for start in sorted(found)], np.int8)) for found in known]


def tagged_spans(text: str, starts: np.ndarray, tags: np.ndarray) -> list[Span]:
    """Spans of a whole text from the tags of its windows; each character follows the window it is most central in."""
    spans: list[Span] = []
    quarter = (WINDOW - STRIDE) // 2
    chosen = {int(start) + quarter: row[quarter:quarter + STRIDE] for start, row in zip(starts, tags, strict=True)}
    kind, begin, place = 0, 0, None
    for start in [*sorted(chosen), None]:
        if kind and start != place:
            spans.append((KINDS[kind - 1], begin, place))
            kind = 0
        if start is None:
            break
        row = chosen[start]
        if kind or row.any():
            for offset, tag in enumerate(row.tolist()):
                if tag != kind:
                    if kind:
                        spans.append((KINDS[kind - 1], begin, start + offset))
                    kind, begin = tag, start + offset
        place = start + STRIDE
    trimmed = []
    for kind_name, start, end in spans:
        start, end = max(start, 0), min(end, len(text))
        found = text[start:end]
        start += len(found) - len(found.lstrip(" \n\t,;:"))
        end -= len(found) - len(found.rstrip(" \n\t,;:.-"))
        start, end = _whole(kind_name, text, start, end)
        if end > start and _plausible(kind_name, text[start:end]):
            trimmed.append((kind_name, start, end))
    return trimmed


def all_spans(texts: list[str], tagger: dict | None) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, by pattern) of every span of each text, by kind and then start.

    A tagged span that overlaps one of the patterns is dropped: patterns win.
    """
    found = [pattern_spans(text) if _HINT.search(text) else [] for text in texts]
    result = [[(*span, True) for span in spans] for spans in found]
    if tagger is not None:
        rows = [k for k, text in enumerate(texts) if _HINT.search(text)]
        for k, (starts, tags) in zip(rows, text_tags(tagger, [texts[k] for k in rows]), strict=True):
            taken = [(s, e) for _, s, e in found[k]]
            for kind, start, end in tagged_spans(texts[k], starts, tags):
                if all(end <= s or start >= e for s, e in taken):
                    result[k].append((kind, start, end, False))
    for spans in result:
        spans.sort(key=lambda span: (KINDS.index(span[0]), *span[1:]))
    return result


def _rewritten(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with some spans in another writing, so that the tagger learns more than the patterns know."""
    parts, moved, last, shift = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start < last:
            continue
        found = text[start:end]
        if rng.random() < 0.4:
            if kind == "phone":
                found = re.sub(r"^\+[0-9]+ ?", "", found) if rng.random() < 0.5 else re.sub("[ -]", ".", found)
            elif kind == "card":
                mark = "./_"[rng.integers(3)]
                found = mark.join(re.findall(".{1,4}", re.sub("[ -]", "", found)))
            elif kind == "email":
                found = found.replace("@", " @ ")
            else:
                found = found.replace(".", " . " if rng.random() < 0.5 else "-")
        parts += [text[last:start], found]
        moved.append((kind, start + shift, start + shift + len(found)))
        shift += len(found) - (end - start)
        last = end
    return "".join([*parts, text[last:]]), moved


def fit_personal_data(documents: DataFrame) -> dict | None:
    """The tagger, trained on spans of the patterns in a bounded sample of texts; None if they hold none.

    Each text gives at most ``TEXT_WINDOWS`` windows, drawn from all of it, half
    of them from those with a span; the tagger learns from ``FIT_WINDOWS`` in all.
    The number of texts sets how many enter the draw, about twice
    ``FIT_DOCUMENTS``, so the task that takes the sample reads no more of a
    larger table.  Copies of a text are drawn one by one.
    """
    hinted = documents.where(F.col("text").rlike("@|[0-9]{3}")).select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    one_in = max(hinted.count() // (2 * FIT_DOCUMENTS), 1)
    sample = (hinted.where(F.pmod("draw", F.lit(one_in)) == 0).orderBy("draw").limit(FIT_DOCUMENTS)
              .mapInArrow(_training_windows, "windows binary, tags binary").toArrow().to_pandas())
    if not len(sample):
        return None
    x = np.concatenate([np.frombuffer(b, np.int8).reshape(-1, WINDOW) for b in sample.windows])[:FIT_WINDOWS]
    tags = np.concatenate([np.frombuffer(b, np.int8).reshape(-1, WINDOW) for b in sample.tags])[:FIT_WINDOWS]
    return fit_tagger(x, tags.astype(np.int64)) if tags.any() else None


def _training_windows(batches):
    rng = np.random.default_rng(3)
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            text, spans = _rewritten(text, pattern_spans(text), rng)
            tags = np.zeros(len(text) + 2 * WINDOW, np.int8)
            for kind, start, end in spans:
                tags[start + STRIDE:end + STRIDE] = KINDS.index(kind) + 1
            starts, x = text_windows(text)
            if len(starts):
                own = tags[starts[:, None] + STRIDE + np.arange(WINDOW)]
                drawn = np.lexsort((rng.random(len(own)), ~own.any(1)))
                drawn = np.unique(np.concatenate([drawn[:TEXT_WINDOWS // 2], rng.permutation(len(own))[:TEXT_WINDOWS // 2]]))
                rows.append((x[drawn].tobytes(), own[drawn].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary()) for k in range(2)],
                                         names=["windows", "tags"])


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))


def add_personal_data(documents: DataFrame, tagger: dict | None, column: str = "spans") -> DataFrame:
    """``documents`` with every span of personal data: kind, start and end in characters, and whether a pattern found it.

    Null and empty texts have no spans.
    """
    def find(texts: pa.Array) -> list:
        keys = ("kind", "start", "end", "exact")
        rows = []
        for start in range(0, len(texts), 500):
            rows += all_spans([text or "" for text in texts.slice(start, 500).to_pylist()], tagger)
        return [pa.array([[dict(zip(keys, span, strict=True)) for span in spans] for spans in rows], SPAN_TYPE)]

    return map_texts(documents, find, f"{column} array<struct<kind string, start long, end long, exact boolean>>")


def mask_personal_data(documents: DataFrame, tagger: dict | None, column: str = "masked") -> DataFrame:
    """``documents`` with the text in which each span is replaced by its kind in brackets.  A null text stays null."""
    def mask(texts: pa.Array) -> list:
        masked = []
        for start in range(0, len(texts), 500):
            rows = texts.slice(start, 500).to_pylist()
            for text, spans in zip(rows, all_spans([text or "" for text in rows], tagger), strict=True):
                parts, last = [], 0
                for kind, begin, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
                    if begin >= last:
                        parts += [text[last:begin], f"[{kind}]"]
                    last = max(last, end)
                masked.append("".join([*parts, text[last:]]) if spans else text)
        return [pa.array(masked, pa.string())]

    return map_texts(documents, mask, f"{column} string")
