"""Token ids of whole texts, with the ids of words remembered between texts.

A byte-level vocabulary splits a text before every single space that stands between
two words, so a word with the space before it has the same ids wherever it occurs.
Words are looked up, and only parts of words not seen yet go through the tokenizer.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import regex
from tokenizers import Tokenizer

#: How byte-level vocabularies part a text before they merge bytes.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space next to white space on both sides, or at the text's end after white space, may join its neighbours.
JOINED_SPACES = re.compile(r"(?:\s|^) (?:\s|$)")
#: One of these strings is in every text that JOINED_SPACES matches, but for spaces at its two ends.
HINTS = [f"{space} " for space in map(chr, range(0x3100)) if space.isspace()]
#: Words, and parts of words, remembered in one process; a memory is emptied when it is full.
REMEMBERED = 500_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(at) for at in range(256, 512))
    return {byte: chr(byte) if byte in shown else next(others) for byte in range(256)}


class TextEncoder:
    """Encodes texts with the byte-level vocabulary in ``path`` to little-endian 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        self.known_parts: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, four bytes an id; a null text has none."""
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif self._must_stay_whole(text):
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
            else:
                words = text.split(" ")
                words[0] = " " + words[0]  # no other word has a space, so this marks the one without a space before it
                try:
                    out.append(b"".join(map(self.known.__getitem__, words)))
                except KeyError:
                    self._learn(words)
                    out.append(b"".join(map(self.known.__getitem__, words)))
        return out

    def _must_stay_whole(self, text: str) -> bool:
        hinted = text[0] == " " or text[-1] == " " or any(hint in text for hint in HINTS)
        return hinted and JOINED_SPACES.search(text) is not None or any(token in text for token in self.special)

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                text = word[1:] if word[:1] == " " else " " + word
                if word.isascii() and word.isalpha():
                    known[word] = self._part_ids(text)
                else:
                    known[word] = b"".join(map(self._part_ids, PARTS.findall(text)))

    def _part_ids(self, part: str) -> bytes:
        ids = self.known_parts.get(part)
        if ids is None:
            if len(self.known_parts) > REMEMBERED:
                self.known_parts.clear()
            tokens = self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
            ids = self.known_parts[part] = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        return ids


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a vocabulary, which keeps its memory from task to task."""
    return TextEncoder(path)
