"""Ids by remembered words equal those of the tokenizer on the whole text."""

import random
import time
from array import array

import pytest
from tokenizers import Tokenizer

from shiftlens.llm import encoding
from shiftlens.llm.encoding import WordEncoder, bare_pieces, spaced_pieces, spaced_text, tokenizer_file

PARTS = ["a", "the", "Word", "12", "!", "'s", "é", "🙂", "\0", "​", "\t", "\r", "\xa0", "\x1c", "\x85", "<|endoftext|>", *[" ", "\n"] * 6]


@pytest.mark.parametrize("name,cut", [("byte_bpe_50k.json", (spaced_pieces, spaced_text)), ("word_bpe_49k.json", (bare_pieces,))])
def test_ids_equal_the_tokenizer(name, cut):
    path = tokenizer_file(name)
    encoder, tokenizer, dice = WordEncoder(path, *cut), Tokenizer.from_file(path), random.Random(1)
    for _ in range(20_000):
        # made-up text with gaps of every kind
        text = "".join(dice.choices(PARTS, k=dice.randint(0, 14)))
        assert encoder.encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_pieces_hold_the_whole_text():
    for text in ("", " ", "\n", "a b\nc", " a  b \n c\n\nd", "a   b c\n\n\n d ", "a \n"):
        assert "".join(map(spaced_text, spaced_pieces(text))) == text


def test_remembered_words_are_dropped_when_unused(monkeypatch):
    monkeypatch.setattr(encoding, "KEPT_SECONDS", 1.0)
    path = tokenizer_file("word_bpe_49k.json")
    first = WordEncoder(path, bare_pieces)
    ids = first.encode("remember these words")
    assert WordEncoder(path, bare_pieces).known is first.known
    time.sleep(1.5)
    later = WordEncoder(path, bare_pieces)
    assert not later.known and first.known and later.encode("remember these words") == ids
