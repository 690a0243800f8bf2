"""Byte-level BPE vocabularies, read from a tokenizers JSON file."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

BYTE_BPE_FILE = "byte_bpe_50k.json"

# How byte-level BPE cuts a text before merging: contractions, then runs of
# letters, numbers or other marks, each with one leading blank, and white space.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else the next one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}


@dataclass
class Vocabulary:
    """Token bytes by id, ids by token bytes, merged pairs in order of rank, and special strings."""

    pieces: list[bytes]
    ids: dict[bytes, int]
    merges: dict[tuple[int, int], int]
    special: dict[str, int] = field(default_factory=dict)


def parse_vocabulary(text: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer in JSON form; anything else is refused."""
    stored = json.loads(text)
    model = stored["model"]
    if model["type"] != "BPE" or (stored.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or stored["normalizer"]:
        raise ValueError("the tokenizer file must hold a byte-level BPE model without a normalizer")
    letters = byte_letters()
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ids = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
    pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for piece, i in [*ids.items(), *((name.encode(), i) for name, i in special.items())]:
        pieces[i] = piece
    merges = {}
    for pair in model["merges"]:
        left, right = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
        merges[ids[left], ids[right]] = ids[left + right]
    return Vocabulary(pieces, ids, merges, special)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The text of a tokenizer file, from the driver's disk or, given a URL, from any store.

    ``path`` defaults to the byte-level file in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)
    if not re.match(r"[a-z0-9]+:", path):  # a file of the driver, which executors need not see
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]
