"""How many tokens each document has, without encoding most of it.

Most words of a text are in the tokenizer's vocabulary as they stand. Which
strings encode alone as one token is found out once, by encoding the whole
vocabulary before the job starts. In the texts such a string counts as one
without a look at the merge rules, and only the rest is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chainlake.llm.text import decoded, given_id, keyed
from chainlake.llm.tokens import definition

_LATIN = "".join(filter(str.isalpha, map(chr, range(256))))
_LONG = 64  # characters; longer pieces are counted anew each time


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Strings, as the tokenizer's split rule returns them, that encode alone as one token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = {token.removesuffix(suffix) for token in tokenizer.get_vocab(with_added_tokens=False)}
    return frozenset(s for s in strings if s and len(tokenizer.model.tokenize(s)) == 1)


class _Units(dict):
    """Tokens of what the split rule returns: one for a whole token, else as many as merging leaves."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model = tokenizer.model

    def __missing__(self, unit: str) -> int:
        return len(self.model.tokenize(unit))


class TokenCounter(dict):
    """Counts the tokens of texts as the tokenizer would encode them, special tokens that stand in a text included.

    Where the split rule drops white space and keeps letters apart from full
    stops and commas, a text is counted word by word, and the counts of at most
    ``remembered`` words are held. Otherwise each text is split whole.
    """

    def __init__(self, definition: str, whole: frozenset[str], remembered: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.units, self.remembered = _Units(self.tokenizer, whole), remembered
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # What the split rule makes of each letter: a word of such letters needs no splitting.
        self.letters = {ord(letter): "".join(self._split(letter)) for letter in _LATIN}
        self.by_word = (self._split(f"{_LATIN}., b \n c") == [_LATIN.translate(self.letters), *map("".join, map(self._split, (".,", "b", "c")))]
                        and not any(c.isspace() for token in self.special for c in token))

    def _split(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, piece: str) -> int:
        word = piece.rstrip(".,")
        if self.by_word and word.isalpha() and max(word) <= _LATIN[-1]:
            count = self.units[word.translate(self.letters)]
            if word != piece:
                count += self[piece[len(word):]]
        elif any(token in piece for token in self.special):
            count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        else:
            count = sum(map(self.units.__getitem__, self._split(piece)))
        if len(piece) <= _LONG:
            self[piece] = count
        return count

    def count(self, text: str) -> int:
        if len(self) > self.remembered:
            self.clear()
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" "))) if self.by_word else self[text]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``tokenizer`` is a file of the tokenizers library. No special tokens are
    added, and nothing is cut or padded. A null text counts as empty and has no
    tokens. Repeated rows give repeated results; other columns are ignored.
    """
    model = definition(tokenizer)
    whole = whole_tokens(Tokenizer.from_str(model))  # as many strings as the vocabulary at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model, whole)
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            counts = pa.array(map(counter.count, decoded(batch)), pa.int64())
            yield pa.record_batch([batch.column("id"), sizes, counts], ["id", "n_bytes", "n_tokens"])

    return keyed(docs).select("id", "text").mapInArrow(count, "id long, n_bytes long, n_tokens long").select(
        given_id().alias("doc_id"), "n_bytes", "n_tokens")
