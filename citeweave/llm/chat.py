"""Chat conversations as token sequences with a loss mask.

A conversation is rendered whole, as ``<|im_start|>role<|im_sep|>text<|im_end|>``
for each turn, and encoded once.  The tokens of a byte-level vocabulary cover
the text without gaps, so their lengths give each token's place, and a binary
search of the learned turns' spans among these places gives the loss mask.  The
three markers are tokens of their own, numbered after the vocabulary's.

Control strings inside roles and texts, also those of other templates, get a
backslash after their first character (``<\\/s>``), and one more if they have
some already.  That can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from citeweave.llm.mapping import map_column
from citeweave.llm.vocabulary import PIECE_PATTERN, parse_vocabulary

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
CONTROL_STRINGS = [*MARKERS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
LEARNED = "assistant"

# No control string holds the first character of one, or a backslash, further on; so none overlap.
_firsts = "".join(re.escape(first) for first in sorted({name[0] for name in CONTROL_STRINGS}))
_rests = "|".join(re.escape(name[1:]) for name in CONTROL_STRINGS)
_CONTROL = re.compile(rf"([{_firsts}])(?=\\*(?:{_rests}))")
_ESCAPED = re.compile(rf"([{_firsts}])\\(?=\\*(?:{_rests}))")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """A conversation's text, and the (start, end) byte places of its learned texts."""
    parts, spans, place = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        parts += [head, body, END]
        start = place + len(head.encode())
        place = start + len(body.encode())
        if role == LEARNED:
            spans.append((start, place))
        place += len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a rendered conversation."""
    turns = (turn.removeprefix(START).split(SEPARATOR) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


class ChatEncoder:
    """A byte-level vocabulary with the template's markers."""

    def __init__(self, tokenizer: str):
        vocabulary = parse_vocabulary(tokenizer)
        self.pieces = [*vocabulary.pieces, *(name.encode() for name in MARKERS)]
        special = {name: len(vocabulary.pieces) + k for k, name in enumerate(MARKERS)}
        self.encoding = tiktoken.Encoding("chat", pat_str=PIECE_PATTERN, mergeable_ranks=vocabulary.ids,
                                          special_tokens=vocabulary.special | special)
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self.tokenizer = tokenizer

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space so long that the pattern's backtracking gives up; the slower library copes
            library = Tokenizer.from_str(self.tokenizer)
            library.add_special_tokens(list(MARKERS))
            return np.array(library.encode(text, add_special_tokens=False).ids)

    def encode(self, turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
        """The rendered text, its token ids, and the (start, end) token places under the loss mask."""
        text, spans = render(turns)
        ids = self._ids(text)
        ends = np.cumsum(self.lengths[ids])
        first = np.searchsorted(ends, spans[:, 0], "right")
        last = np.searchsorted(ends - self.lengths[ids], spans[:, 1], "left")
        return text, ids, np.stack([first, last], 1)

    def learned_text(self, ids: np.ndarray, mask: list[dict]) -> str:
        """All text under the loss mask, read back from the tokens."""
        return "".join(unescape(b"".join(self.pieces[i] for i in ids[part["start"]:part["end"]]).decode()) for part in mask)


_encoders: dict[int, ChatEncoder] = {}


def _encoder(key: int, tokenizer: str) -> ChatEncoder:
    """One encoder per Python worker."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChatEncoder(tokenizer)
    return _encoders[key]


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, formatted, token_ids, loss_mask): one row per conversation of (conv_id, turn, role, text).

    Turns follow ``turn``, nulls first, then role and text; repeated rows are
    turns too.  A null role or text is empty, and a null conv_id is a
    conversation.  ``token_ids`` are little-endian unsigned 32-bit integers;
    ``loss_mask`` lists the token ranges that hold the assistant's texts.  Other
    columns are ignored.  Rows stream through a task in order, so it holds one
    conversation at a time.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(tokenizer)
    key = hash(tokenizer)
    ids = conversations.schema["conv_id"].dataType
    schema = StructType([StructField("conv_id", ids), *StructType.fromDDL(
        "formatted string, token_ids binary, loss_mask array<struct<start: int, end: int>>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, turns = None, []

        def encoded() -> tuple:
            text, tokens, mask = _encoder(key, shared.value).encode(turns)
            return number, text, tokens.astype("<u4").tobytes(), [{"start": a, "end": b} for a, b in mask.tolist()]

        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if turns and conv_id != number:
                    done.append(encoded())
                    turns = []
                number = conv_id
                turns.append((role or "", text or ""))
            if done:
                yield table(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if turns:
            yield table([encoded()], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.string(), pa.binary(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)],
                                          names=schema.names)

    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(run, schema))


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What a reader of formatted conversations gets: turns from the text, learned text from the tokens, as digests.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    ``turns_sha256`` covers role, newline, text and newline of every turn.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(tokenizer)
    key = hash(tokenizer)

    def compute(rows: pa.Array) -> list:
        encoder, found = _encoder(key, shared.value), []
        for row in rows.to_pylist():
            turns = read_turns(row["formatted"])
            learned = encoder.learned_text(np.frombuffer(row["token_ids"], "<u4"), row["loss_mask"])
            found.append((len(turns), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                          len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(row["formatted"])))
        return [list(column) for column in zip(*found, strict=True)]

    rows = formatted.select("conv_id", F.struct("formatted", "token_ids", "loss_mask").alias("row"))
    return map_column(rows, "row", compute, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                            "formatted_chars long").drop("row")
