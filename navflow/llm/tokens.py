"""Tokenizing many texts with one of the ``tokenizers`` library's vocabularies."""

from __future__ import annotations

import re
import string
from itertools import batched, compress

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The words that a task remembers the ids of, at most.
REMEMBERED = 250_000

# New words that are joined to one text, and texts that the library encodes at once.
_JOINED, _TOGETHER = 512, 8192

# Byte-level vocabularies never join a visible character to white space after it, nor a
# letter or digit to the mark after it, so a text may be cut there.  A word then is the
# same whatever mark follows it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARK = re.escape(string.punctuation.replace("'", ""))
_PIECE = re.compile(rf"[{_SPACE}]*[^\W_]++(?=[{_MARK}{_SPACE}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

_encoders: dict[int, "Encoder"] = {}


def _added(token) -> str:
    """A pattern for the added token ``token`` with the white space that it takes in."""
    if token.single_word:
        raise ValueError(f"{token.content!r} depends on the letters around it, so texts can't be cut there")
    return rf"{f'[{_SPACE}]*' * token.lstrip}{re.escape(token.content)}{f'[{_SPACE}]*' * token.rstrip}"


class Encoder(dict):
    """Token ids of texts; equal to encoding each text whole.

    Texts are cut at the strings of added tokens, such as ``<|endoftext|>``, which have
    ids of their own.  What is between them is cut into words with the white space before
    them, and the library encodes every distinct one once.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        added = sorted(self.tokenizer.get_added_tokens_decoder().values(), key=lambda x: -len(x.content))
        self.added = re.compile(f"({'|'.join(map(_added, added)) or '(?!)'})")
        # Byte-level vocabularies write a space as this letter.
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in tokens.items() if token.startswith("Ġ")]] = True
        self.joins = int(self.spaced[self._ids([" a a"])[0]].sum()) == 2 and not any(" " in x.content[1:] for x in added)
        self.new: list[str] = []
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.ids, self.first, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for some in batched(texts, _TOGETHER):
            found += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]
        return found

    def _learn(self) -> None:
        """Encodes the new words.

        Words that begin with a space and have no other white space are encoded as one
        text: exactly their first tokens begin with a space, which tells them apart.
        """
        joined = np.array([self.joins and word[0] == " " and not word[1:2].isspace() and not self.added.match(word) for word in self.new])
        together = self._ids(["".join(x) for x in batched(compress(self.new, joined), _JOINED)])
        alone = self._ids(list(compress(self.new, ~joined)))
        ids = np.concatenate([np.zeros(0, np.uint32), *together, *alone])
        spaced = sum(map(len, together))
        first = np.empty(len(self.new), np.int64)
        first[joined] = np.flatnonzero(self.spaced[ids[:spaced]])
        first[~joined] = spaced + np.cumsum([0, *map(len, alone)])[:-1]
        length = np.empty(len(self.new), np.int64)
        length[joined] = np.diff(first[joined], append=spaced)
        length[~joined] = [len(x) for x in alone]
        self.first = np.concatenate([self.first, len(self.ids) + first])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids])
        self.new = []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (and the last one's end); null texts are empty."""
        if len(self) > REMEMBERED:
            self._forget()
        pieces = []
        for text in texts:
            found = []
            for k, part in enumerate(self.added.split(text or "")):
                found += [part] if k % 2 else _PIECE.findall(part)
            pieces.append(np.fromiter(map(self.__getitem__, found), np.int64, len(found)))
        if self.new:
            self._learn()
        numbers = np.concatenate(pieces) if pieces else np.zeros(0, np.int64)
        lengths = self.length[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.first[numbers] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[source], ends[np.cumsum([0, *map(len, pieces)])]

    def encode_documents(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after every text."""
        ids, begin = self.encode(texts)
        return np.insert(ids, begin[1:], end_id), begin + np.arange(len(begin))


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file's text for all tasks; only the driver needs the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(vocabulary: Broadcast) -> Encoder:
    """This Python worker's encoder, which keeps what it has learned from one task to the next."""
    text = vocabulary.value
    key = hash(text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(text)
    return _encoders[key]


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)
