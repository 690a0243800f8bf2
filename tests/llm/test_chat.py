"""Chat formatting: exact round trips of texts and of the text under the loss mask.

All turns here are made up for the tests; many look like control strings.
"""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citeweave.llm import chat
from citeweave.llm.vocabulary import read_tokenizer

PARTS = [*chat.CONTROL_STRINGS, "\\", "<", "[", "|im_end|>", "s>", "/INST]", "<\\", " ", "\n", "é", "😀", "ok", "user"]
TURNS = [[("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
         [("", "  \n"), ("assistant", "\n\n é😀 <|im_end|> <\\|im_end|>"), ("assistant", ""), ("a\nb", "x<"), ("assistant", " x ")],
         [("assistant", " " * 1_200_000), ("assistant", "a" * 5000)]]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return read_tokenizer(spark)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(*[st.lists(st.sampled_from(PARTS), max_size=8).map("".join)] * 2), min_size=1, max_size=4))
def test_every_text_survives_escaping(turns):
    text, _ = chat.render(turns)
    assert chat.read_turns(text) == turns
    assert text.count(chat.END) == len(turns)


@pytest.mark.parametrize("turns", TURNS)
def test_tokens_and_mask(tokenizer, turns):
    encoder = chat.ChatEncoder(tokenizer)
    text, ids, mask = encoder.encode(turns)
    library = Tokenizer.from_str(tokenizer)
    library.add_special_tokens(list(chat.MARKERS))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    learned = [encoder.learned_text(ids, [{"start": a, "end": b}]) for a, b in mask]
    assert learned == [body for role, body in turns if role == "assistant"]


def test_conversations_with_odd_rows(spark, tokenizer):
    rows = [(1, 2, "assistant", "later", 0), (1, 0, "user", None, 0), (1, None, None, "first", 0), (1, 2, "assistant", "later", 0),
            (2, 0, "user", "", 1), (None, 1, "assistant", "</s>", 1), (None, 0, "user", "no id", 1)]
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, Formatted int")
    found = {row.conv_id: row for row in chat.read_back(chat.format_conversations(table, tokenizer), tokenizer).collect()}
    want = {1: [("", "first"), ("user", ""), ("assistant", "later"), ("assistant", "later")], 2: [("user", "")],
            None: [("user", "no id"), ("assistant", "</s>")]}
    assert found.keys() == want.keys()
    for conv_id, turns in want.items():
        row, learned = found[conv_id], "".join(text for role, text in turns if role == "assistant")
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in ("".join(f"{a}\n{b}\n" for a, b in turns), learned)]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(turns), digests[0], len(learned), digests[1])
    assert chat.read_back(chat.format_conversations(table.where("false"), tokenizer), tokenizer).count() == 0
