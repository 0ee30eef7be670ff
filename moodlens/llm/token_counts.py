"""Exact token counts of every text, huge ones included.

A huge document is encoded in overlapping windows with offsets. Neighbouring
windows are spliced in their overlap at a single space before a character that
is not white space, or at full-width punctuation after a letter or digit: a
byte-level tokenizer starts a new token there whatever stands around it. Where an
overlap has no such place, it is widened, and then the window is doubled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodlens.llm.encoding import SEPARATORS, SPACED_PIECES, WordCache, load_tokenizer
from moodlens.llm.words import slices

#: these always begin a token
_STABLE = re.compile(r" (?=\S)|(?<=[^\W_])[、。，！？；：]")


def count_in_windows(tokenizer: Tokenizer, text: str, window: int, overlap: int) -> int:
    """Tokens of ``text``, encoding at most about ``window`` characters at a time."""
    starts_of = lambda a, b: np.fromiter(
        (s for s, _ in tokenizer.encode(text[a:b], add_special_tokens=False).offsets), np.int64) + a
    end, done, total = window, 0, 0  # tokens that start before `done` are counted
    starts = starts_of(0, end)
    while end < len(text):
        shared, cut = overlap, None
        while cut is None and end < len(text):
            for found in _STABLE.finditer(text, max(done + 1, end - shared), end):
                cut = found.start()
            if cut is None and end - shared <= done + 1:  # no stable place in all of it
                end += end - done
                starts = starts_of(done, end)
            shared *= 2
        if cut is None:
            break
        after = starts_of(max(done, cut - overlap), cut + window)
        if cut not in starts or cut not in after:  # a tokenizer with other rules
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        total += int(np.count_nonzero((starts >= done) & (starts < cut)))
        starts, done, end = after, cut, cut + window
    return total + int(np.count_nonzero(starts >= done))


@cache
def _token_counter(path: str, window: int, overlap: int):
    tokenizer = load_tokenizer(path)
    sizes = lambda pieces: [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    known = WordCache(SPACED_PIECES, sizes, sum, before=" ")
    special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    unusual = re.compile("|".join([r" \s", r"^\s", r" $", SEPARATORS.pattern, *special]))

    def count(texts: list[str]) -> list[int]:
        # Cut at spaces; all words but the first have one in front.
        cut = [None if len(t) > window or unusual.search(t) else t.split(" ") for t in texts]
        first = {words[0] for words in cut if words}
        heads = dict(zip(first, sizes(list(first))))
        known.learn(chain.from_iterable(words[1:] for words in cut if words))
        return [count_in_windows(tokenizer, text, window, overlap) if words is None
                else heads[words[0]] + sum(map(known.__getitem__, words[1:]))
                for text, words in zip(texts, cut)]

    return count


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", limit: int = 1024,
                 window: int = 50_000, overlap: int = 500,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens that a byte-level tokenizer gives for each whole text.

    ``tokenizer`` is a file's path, or its name in the folder that TOKENIZER_DIR
    names on every machine. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens). The tokenizer's special
    strings count as one token where they stand in a text; none are added. Null
    texts count as empty; repeated rows are counted one by one.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_bytes": frame["n_bytes"],
                "n_tokens": _token_counter(tokenizer, window, overlap)(frame["text"].tolist())})

    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.octet_length(text).alias("n_bytes"))
    return docs.mapInPandas(
        counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long",
    ).withColumn("over_limit", F.col("n_tokens") > limit)
