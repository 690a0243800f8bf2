"""Token counts of whole texts, huge ones by overlapping chunks.

A huge text is encoded in chunks that overlap.  Two neighbouring encodings are
spliced at a place that is provably a boundary in both and in the whole text: a
blank after a visible character, where both chunks start a token and agree on
the tokens up to the next such place.  If an overlap holds no such place, it is
widened until it does or until the chunks are one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from citeweave.llm.bpe import WHITE
from citeweave.llm.mapping import map_texts
from citeweave.llm.vocabulary import PIECE_PATTERN, Vocabulary, parse_vocabulary

CHUNK = 65_536
OVERLAP = 512
_STABLE = re.compile(rf"(?<=[^{WHITE}]) (?=[^{WHITE}])")


class TokenCounter:
    """Counts tokens with one vocabulary, in memory that does not grow with the tokens of a text."""

    def __init__(self, vocabulary: Vocabulary, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.encoding = tiktoken.Encoding("counts", pat_str=PIECE_PATTERN, mergeable_ranks=vocabulary.ids,
                                          special_tokens=vocabulary.special)
        self.special = list(vocabulary.special)
        self.lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self.chunk, self.overlap = chunk, overlap

    def encode(self, text: str) -> list[int]:
        if any(name in text for name in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def _splice(self, text: str, start: int, middle: int, end: int, left: np.ndarray,
                right: np.ndarray) -> tuple[int, int, int] | None:
        """(cut, tokens of ``left`` before it, tokens of ``right`` before it) for left = [start, end), right = [middle, ...)."""
        left_ends, right_ends = np.cumsum(self.lengths[left]), np.cumsum(self.lengths[right])
        skipped = len(text[start:middle].encode())
        places = [m.start() for m in _STABLE.finditer(text, middle + 1, end - 1)]
        for cut, after in zip(places[:-1], places[1:], strict=True):
            a = len(text[middle:cut].encode())
            b = a + len(text[cut:after].encode())
            (i, k), (j, m) = np.searchsorted(left_ends, [skipped + a, skipped + b]), np.searchsorted(right_ends, [a, b])
            if (k < len(left) and m < len(right) and left_ends[i] == skipped + a and right_ends[j] == a
                    and right_ends[m] == b and left_ends[k] == skipped + b and np.array_equal(left[i + 1:k + 1], right[j + 1:m + 1])):
                return cut, int(i) + 1, int(j) + 1
        return None

    def count(self, text: str) -> int:
        if len(text) <= self.chunk + self.overlap:
            return len(self.encode(text))
        total, start, end = 0, 0, self.chunk
        left = np.array(self.encode(text[:end]))
        while end < len(text):
            overlap, found = self.overlap, None
            while found is None and end - overlap > start:
                middle = end - overlap
                stop = min(end + self.chunk, len(text))
                right = np.array(self.encode(text[middle:stop]))
                found = self._splice(text, start, middle, end, left, right)
                overlap *= 4
            if found:
                start, before, dropped = found
                total += before
                left, end = right[dropped:], stop
            else:  # no stable place in the whole chunk: encode it together with the next one
                end = min(end + max(self.chunk, end - start), len(text))
                left = np.array(self.encode(text[start:end]))
        return total + len(left)


_counters: dict[int, TokenCounter] = {}


def add_token_counts(documents: DataFrame, tokenizer: str, column: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of each whole text.

    ``tokenizer`` is the text of a byte-level BPE file.  No begin or end tokens
    are added; a special string inside a text is one token.  A null text
    counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    key = hash(tokenizer)

    def count(texts: pa.Array) -> list:
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(parse_vocabulary(shared.value))
        return [pa.array([_counters[key].count(text.as_py() or "") for text in texts], pa.int64())]

    return map_texts(documents, count, f"{column} long")
