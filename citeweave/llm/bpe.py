"""BPE encoding by a trie of distinct words, and decoding.

The last token of a word's encoding follows from the encodings of its shorter
prefixes: it is the one token that ends the word and that BPE would leave apart
from the last token before it.  So the distinct words of a batch form a trie, the
last-token state passes from each prefix to those below it, and every prefix
that words share is encoded once.  Frequent words stay in a bounded cache from
batch to batch.  Words of more than ``DEPTH`` bytes, which hardly ever share
such a prefix, are merged one by one in time nearly proportional to their length.

Texts are cut before a blank that follows a visible character.  BPE never joins
anything across such a place, so the parts can be encoded apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from citeweave.llm.mapping import map_texts
from citeweave.llm.text_arrays import BASE
from citeweave.llm.vocabulary import PIECE_PATTERN, Vocabulary, parse_vocabulary

CACHED_PARTS = 400_000
CACHED_PAIRS = 800_000
BATCH_CHARS = 4_000_000
DEPTH = 32  # bytes of the words that go through the trie; longer ones are merged alone, by a queue
WHITE = "\t-\r \x85\xa0  -     　"
_IRREGULAR = re.compile(rf"^ |[{WHITE}] ")
_CUT = re.compile(rf"(?<=[^{WHITE}])(?= )")
_PIECES = regex.compile(PIECE_PATTERN)


# Tokens are looked up by hash; letters here keep their case.
BYTE_HASH = np.random.default_rng(9).integers(0, 1 << 64, 256, dtype=np.uint64)


class WordTrie:
    """Encodes words with one vocabulary; see the module's description."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        halves = {whole: pair for pair, whole in vocabulary.merges.items()}
        self.rank = {whole: rank for rank, whole in enumerate(vocabulary.merges.values())}
        self.halves = halves
        self.letters = [vocabulary.ids[bytes([letter])] for letter in range(256)]
        self.lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self.shift = np.cumprod(np.r_[np.uint64(1), np.full(DEPTH, BASE)])
        short = {piece: token for piece, token in vocabulary.ids.items() if len(piece) <= DEPTH}
        keys = np.array([self._key(piece) for piece in short], np.uint64)
        order = np.argsort(keys)
        self.token_keys, self.token_ids = keys[order], np.array(list(short.values()))[order]
        self.apart: dict[int, bool] = {}
        self.after_blank: dict[str, bytes] = {}
        self.at_start: dict[str, bytes] = {}

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for letter in piece:
            key = (key * int(BASE) + int(BYTE_HASH[letter])) & 0xFFFFFFFFFFFFFFFF
        return key

    def _edge(self, token: int, side: int) -> Iterable[tuple[int, float]]:
        """The tokens that lie at one end of ``token`` while it is merged, each with the rank that ends it."""
        until = float("inf")
        while True:
            yield token, until
            if token not in self.halves:
                return
            until = self.rank[token]
            token = self.halves[token][side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE, given the bytes of both tokens in a row, yields exactly these two."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                joined = self.vocabulary.merges.get((a, b))
                # Of equal merges the leftmost comes first.
                if joined is not None and self.rank[joined] < a_until and self.rank[joined] <= b_until:
                    return False
        return True

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens stays apart; every distinct pair is worked out once."""
        pairs, place = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
        free = np.empty(len(pairs), bool)
        for k, pair in enumerate(pairs.tolist()):
            known = self.apart.get(pair)
            if known is None:
                known = self.apart[pair] = self.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
            free[k] = known
        return free[place]

    def _encode_long(self, word: bytes) -> bytes:
        """One word of any length: a queue of possible merges, lowest rank first and of equal ones the leftmost."""
        merges, rank, size = self.vocabulary.merges, self.rank, len(word)
        tokens = [self.letters[letter] for letter in word] + [-1]
        after, before = list(range(1, size + 2)), list(range(-1, size))
        bits = size.bit_length()
        queue = [rank[joined] << bits | place for place, joined in enumerate(map(merges.get, pairwise(tokens)))
                 if joined is not None]
        heapify(queue)
        while queue:
            best = heappop(queue)
            place = best & ((1 << bits) - 1)
            follower = after[place]
            joined = merges.get((tokens[place], tokens[follower]))
            if joined is None or rank[joined] != best >> bits:
                continue  # one of the two tokens has been merged since
            tokens[place], tokens[follower] = joined, -1
            after[place] = follower = after[follower]
            before[follower] = place
            for left, right in ((before[place], place), (place, follower)):
                joined = merges.get((tokens[left], tokens[right])) if left >= 0 else None
                if joined is not None:
                    heappush(queue, rank[joined] << bits | left)
        return np.array([token for token in tokens if token >= 0], "<u4").tobytes()

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct word, as little-endian unsigned 32-bit integers.

        Sorted words are the leaves of their trie in order: a prefix is a node
        of its own where a word first differs from the one before.  All nodes
        of one depth are worked out together.
        """
        words = sorted(words)
        encoded = {word: self._encode_long(word) for word in words if len(word) > DEPTH}
        words = [word for word in words if len(word) <= DEPTH]
        if not words:
            return encoded
        count, size = len(words), np.fromiter(map(len, words), np.int64, len(words))
        letters = np.array(words, f"S{DEPTH}").view(np.uint8).reshape(count, DEPTH)
        shared = np.zeros(count, np.int64)
        shared[1:] = np.minimum(np.logical_and.accumulate(letters[1:] == letters[:-1], axis=1).sum(1),
                                np.minimum(size[1:], size[:-1]))
        prefix = np.zeros((DEPTH + 1, count), np.uint64)
        last = np.zeros((DEPTH + 1, count), np.int64)
        for end in range(1, int(size.max()) + 1):
            prefix[end] = prefix[end - 1] * BASE + BYTE_HASH[letters[:, end - 1]]
            own = (shared < end) & (size >= end)
            open_nodes = np.flatnonzero(own)
            for start in range(end):
                if not len(open_nodes):
                    break
                keys = prefix[end, open_nodes] - prefix[start, open_nodes] * self.shift[end - start]
                slot = np.minimum(np.searchsorted(self.token_keys, keys), len(self.token_keys) - 1)
                hit = np.flatnonzero(self.token_keys[slot] == keys)
                tokens = self.token_ids[slot[hit]]
                if start:
                    free = self._may_follow(last[start, open_nodes[hit]], tokens)
                    hit, tokens = hit[free], tokens[free]
                last[end, open_nodes[hit]] = tokens
                open_nodes = np.delete(open_nodes, hit)
            # A shared prefix takes the state of the word that brought it in.
            last[end] = last[end, np.maximum.accumulate(np.where(own, np.arange(count), 0))]
        found, end = np.zeros((DEPTH, count), "<u4"), size.copy()
        total = np.zeros(count, np.int64)
        while end.any():
            rows = np.flatnonzero(end)
            tokens = last[end[rows], rows]
            found[DEPTH - 1 - total[rows], rows] = tokens
            end[rows] -= self.lengths[tokens]
            total[rows] += 1
        packed = np.ascontiguousarray(found.T).tobytes()
        for k, (word, tokens) in enumerate(zip(words, total.tolist(), strict=True)):
            encoded[word] = packed[4 * ((k + 1) * DEPTH - tokens):4 * (k + 1) * DEPTH]
        return encoded

    def _learn(self, parts: set[str], blank: str, known: dict[str, bytes]) -> None:
        cut = {part: [piece.encode() for piece in _PIECES.findall(blank + part)] for part in parts}
        words = self.encode_words({piece for pieces in cut.values() for piece in pieces})
        for part, pieces in cut.items():
            known[part] = words[pieces[0]] if len(pieces) == 1 else b"".join([words[piece] for piece in pieces])

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text; special strings become their own tokens."""
        if len(self.after_blank) + len(self.at_start) > CACHED_PARTS:
            self.after_blank.clear()
            self.at_start.clear()
        if len(self.apart) > CACHED_PAIRS:
            self.apart.clear()
        special = self.vocabulary.special
        split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        cut: list[list[int | tuple[str, list[str]]]] = []
        for text in texts:
            runs = split.split(text) if split and any(name in text for name in special) else [text]
            row: list[int | tuple[str, list[str]]] = []
            for place, run in enumerate(runs):
                if place % 2:
                    row.append(special[run])
                elif _IRREGULAR.search(run):
                    head, *rest = _CUT.split(run)
                    row.append((head, [part[1:] for part in rest]))
                else:
                    head, *rest = run.split(" ")
                    row.append((head, rest))
            cut.append(row)
        runs = [run for row in cut for run in row if isinstance(run, tuple)]
        self._learn({head for head, _ in runs} - self.at_start.keys(), "", self.at_start)
        new: set[str] = set()
        for _, rest in runs:
            new.update(rest)
        self._learn(new - self.after_blank.keys(), " ", self.after_blank)
        find = self.after_blank.__getitem__
        return [b"".join([run.to_bytes(4, "little") if isinstance(run, int)
                          else self.at_start[run[0]] + b"".join(map(find, run[1])) for run in row]) for row in cut]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        pieces = self.vocabulary.pieces
        return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_tries: dict[int, WordTrie] = {}


def add_tokens(documents: DataFrame, tokenizer: str, ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``documents`` with each whole text's token ids and, if ``decoded`` names a column, the text decoded from them.

    ``tokenizer`` is the text of a byte-level BPE file.  Ids are packed as
    little-endian unsigned 32-bit integers in a binary column, four bytes a
    token.  A null text counts as empty and has no tokens.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    key = hash(tokenizer)

    def encode(texts: pa.Array) -> list:
        if key not in _tries:  # a worker keeps its trie for later tasks
            _tries.clear()
            _tries[key] = WordTrie(parse_vocabulary(shared.value))
        trie = _tries[key]
        found: list[bytes] = []
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size > BATCH_CHARS:
                found += trie.encode_texts(waiting)
                waiting, size = [], 0
        found += trie.encode_texts(waiting)
        return [pa.array(found, pa.binary())] + ([[trie.decode(x) for x in found]] if decoded else [])

    return map_texts(documents, encode, f"{ids} binary" + (f", {decoded} string" if decoded else ""))
