"""Token ids by a tokenizer file, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
import sys
import types
from array import array
from collections.abc import Callable
from threading import Timer

#: Distinct words kept per Python worker, to bound its memory; frequent words come early.
MAX_WORDS = 300_000
#: Seconds that they are kept after the last task that encoded texts began.
KEPT_SECONDS = 60.0

#: Marks the first piece of a text. A lone surrogate is in no text that Spark holds.
FIRST = "\ud800"
#: White space that byte-level tokenizers may take as one token: three in a row, or two at the end.
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")
_BEFORE_WORD = re.compile(r"(?<=\S) (?=\S)")


def spaced_pieces(text: str) -> list[str]:
    """Cut before spaces and line feeds; ``spaced_text`` gives each piece's own text.

    Byte-level tokenizers glue one space to the word that follows and never merge over
    such a cut, so the pieces' ids in a row are the ids of the text. Texts with longer
    gaps are cut at single spaces only.
    """
    pieces = _BEFORE_WORD.split(text) if _LONG_GAP.search(text) else text.replace("\n", " \n").split(" ")
    pieces[0] = FIRST + pieces[0]
    return pieces


def spaced_text(piece: str) -> str:
    """The part of the text that a piece of ``spaced_pieces`` stands for."""
    if piece.startswith(FIRST):
        return piece[1:]
    return piece if piece.startswith("\n") else " " + piece


def bare_pieces(text: str) -> list[str]:
    """Words without their separators, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``pieces`` cuts a text where the tokenizer never merges, and ``text_of`` gives the
    text that a piece stands for. A text that holds one
    of the tokenizer's added tokens, such as an end mark, is left to the library
    whole, which gives each its own id.
    """

    def __init__(self, path: str, pieces: Callable[[str], list[str]], text_of: Callable[[str], str] = str) -> None:
        from tokenizers import Tokenizer

        self.pieces, self.text_of = pieces, text_of
        self.known, self.parts = _tables(path)
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.tokenizer = tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content for token in added if not token.normalized]
        self.added_normalized = [self.normalize(token.content) for token in added if token.normalized]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text as bytes; a missing text is an empty one."""
        text = text or ""
        if self._holds_added(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        pieces = self.pieces(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            found = [self._new(piece) if ids is None else ids for piece, ids in zip(pieces, found)]
        return b"".join(found)

    def _holds_added(self, text: str) -> bool:
        if any(token in text for token in self.added):
            return True
        if not self.added_normalized:
            return False
        text = self.normalize(text)
        return any(token in text for token in self.added_normalized)

    def _new(self, piece: str) -> bytes:
        """Ids of a piece: the tokenizer's own steps, with merged parts remembered."""
        ids, text = b"", self.text_of(piece)
        for part, _ in self.split(self.normalize(text)) if text else ():
            merged = self.parts.get(part)
            if merged is None:
                merged = array("I", [token.id for token in self.merge(part)]).tobytes()
                if len(self.parts) < MAX_WORDS:
                    self.parts[part] = merged
            ids += merged
        if len(self.known) < MAX_WORDS:
            self.known[piece] = ids
        return ids


def _tables(path: str) -> tuple[dict[str, bytes], dict[str, bytes]]:
    """Word tables of this process: Spark reuses Python workers, so later tasks find them filled.

    Work of another kind in the same worker gets their memory back after a while; a task that still uses them keeps its own.
    """
    shared = sys.modules.setdefault("_encoded_words", types.ModuleType("_encoded_words")).__dict__
    known, parts, timer = shared.get(path, ({}, {}, None))
    if timer:
        timer.cancel()
    timer = Timer(KEPT_SECONDS, shared.pop, (path, None))
    timer.daemon = True
    shared[path] = known, parts, timer
    timer.start()
    return known, parts


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
