"""Encoding texts piece by piece, remembering the pieces seen before.

Most of a corpus consists of words that occur again and again. Tokenizers never
join characters across certain boundaries, so a text is cut there, each distinct
piece is encoded once per worker process, and the results are put together.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer


_LETTERS, _OTHERS = r"[^\W_]+", r"(?:[^\w\s]|_)"
#: Letters and digits, or signs; an apostrophe keeps what follows, as in "don't".
#: One regular expression for tokenizers that drop white space, one for those
#: that begin a word with the space before it.
WORD_PIECES = re.compile(rf"{_OTHERS}*'{_LETTERS}|{_LETTERS}|{_OTHERS}+")
SPACED_PIECES = re.compile(rf" ?{_OTHERS}*'{_LETTERS}| ?{_LETTERS}| ?{_OTHERS}+|\s+(?!\S)|\s+")
#: These count as white space for the expressions above, but not for tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer stored at ``path``, or in the folder that TOKENIZER_DIR names."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path))


class Memory(dict):
    """Results by key, in two generations.

    When it holds more than ``most``, all become the older generation. Those asked for
    again come back from there, so frequent keys stay and rare ones go.
    """

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.older = most, {}

    def age(self) -> None:
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()

    def missing(self, keys: set) -> set:
        """Those of ``keys`` that neither generation holds; the others are here afterwards."""
        new = keys.difference(self)
        again = [key for key in new if key in self.older]
        self.update(zip(again, map(self.older.__getitem__, again)))
        return new.difference(again)


class WordCache(Memory):
    """What a tokenizer makes of each word, put together from the word's pieces.

    ``pieces`` finds the pieces of a word with ``before`` put before it, ``encode``
    gives a result for each of a list of pieces, ``join`` the result for the word.
    A word of letters alone must be one piece.
    """

    def __init__(self, pieces: re.Pattern, encode: Callable, join: Callable, before: str = "",
                 most: int = 350_000) -> None:
        super().__init__(most)
        self.cut, self.encode, self.join, self.before = pieces.findall, encode, join, before
        self.pieces = Memory(most) if before else self

    def learn(self, words: Iterable[str]) -> None:
        """Make sure that all ``words`` are known."""
        self.age()
        self.pieces.age()
        new = self.missing(set(words))
        whole = [word for word in new if word.isalpha()]
        self.update(zip(whole, self.encode([self.before + word for word in whole])))
        cut = {word: self.cut(self.before + word) for word in new.difference(whole)}
        pieces = list(self.pieces.missing(set(chain.from_iterable(cut.values()))))
        self.pieces.update(zip(pieces, self.encode(pieces)))
        for word, parts in cut.items():
            self[word] = self.join(map(self.pieces.__getitem__, parts))


def ids_of_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each word as 32-bit numbers, for tokenizers that drop white space.

    Many words are encoded as one text, with a sign between them whose single id
    tells where a word ends.
    """
    mark = tokenizer.encode("~", add_special_tokens=False).ids
    plain = [w for w in words if "~" not in w and len(mark) == 1]
    out = {}
    for k in range(0, len(plain), 500):
        some = plain[k:k + 500]
        ids = tokenizer.encode_batch_fast([" ~ ".join([*some, ""])], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(np.array(ids) == mark[0]).tolist()
        raw, begin = array("I", ids).tobytes(), 0
        for word, end in zip(some, ends, strict=True):
            out[word] = raw[4 * begin:4 * end]
            begin = end + 1
    rest = [w for w in words if w not in out]
    for word, e in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
        out[word] = array("I", e.ids).tobytes()
    return [out[w] for w in words]
