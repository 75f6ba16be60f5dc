"""Token ids of whole texts inside tasks."""

from __future__ import annotations

import re
from array import array
from pathlib import Path

from tokenizers import Tokenizer

_TWO_SPACES = re.compile(r"\s\s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n])")


class _Pieces(dict):
    """Ids of pieces of text. Each word is encoded when it is first met, and put together with marks behind it."""

    def __init__(self, tokenizer: Tokenizer, lead: str, opening: _Pieces | None = None):
        super().__init__()
        self.tokenizer, self.lead = tokenizer, lead
        self.model = tokenizer.model
        # Pieces that no space stands in front of.
        self.opening = self if opening is None else opening
        self.marks: dict[str, bytes] = {}
        # What the model gets for each Latin letter. A word of such letters is
        # one unit for it, and most pieces are words: they skip the split rule.
        self.letters = {c: _units(tokenizer, chr(c)) for c in range(256) if chr(c).isalpha()}
        self.front = _units(tokenizer, lead + "a").removesuffix(self.letters[ord("a")])

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and (piece.isascii() or max(piece) < "\u0100"):
            data = array("I", [t.id for t in self.model.tokenize(self.front + piece.translate(self.letters))]).tobytes()
        elif (word := piece.rstrip(".,")) != piece and word.isalpha():
            return self[word] + self.between(piece[len(word):])
        else:
            line, _, rest = piece.partition("\n")
            if line and rest and not line[-1].isspace() and not rest[0].isspace():
                return self[line] + self.between("\n") + self.opening[rest]
            data = self.encode(self.lead + piece)
        self[piece] = data
        return data

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def between(self, marks: str) -> bytes:
        """Ids of what follows a word: full stops, commas, a line feed."""
        if marks not in self.marks:
            self.marks[marks] = self.encode(marks)
        return self.marks[marks]


def _units(tokenizer: Tokenizer, text: str) -> str:
    return "".join(unit for unit, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text))


class Encoder:
    """Encodes texts to little-endian 32-bit token ids.

    Texts are encoded piece by piece, and the ids of a piece are remembered,
    since most words come again. A piece starts where white space follows other
    text. That gives the ids of the whole text for tokenizers whose split rule
    never joins text with white space behind it and keeps letters apart from
    full stops and commas, as byte-level and word-level BPE rules do. At most ``remembered`` pieces are held; then it starts anew.
    """

    def __init__(self, definition: str, remembered: int = 600_000):
        tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.first = _Pieces(tokenizer, "")
        self.spaced = _Pieces(tokenizer, " ", self.first)

    def __call__(self, text: str) -> bytes:
        if len(self.first) + len(self.spaced) > self.remembered:
            self.first.clear()
            self.spaced.clear()
        if _TWO_SPACES.search(text) or text[-1:].isspace() or text[:1].isspace():
            return b"".join(map(self.first.__getitem__, _BEFORE_SPACE.split(text)))
        pieces = text.split(" ")
        return self.first[pieces[0]] + b"".join(map(self.spaced.__getitem__, pieces[1:]))


def definition(path: str) -> str:
    """A tokenizer file's content. It goes to the tasks, which need no such file."""
    return Path(path).read_text(encoding="utf-8")
