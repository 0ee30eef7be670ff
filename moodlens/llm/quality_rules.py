"""Quality rules on repetition and size.

Rolling hashes of word runs of several lengths tell which runs occur again in
the same text; the rules look at the share of characters that such repeats and
repeated lines cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import U64, Words, mix, run_hashes, slices

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
#: For each length in words of the runs looked at, the largest share of a text's word
#: characters that may lie in runs that occurred before. Long repeats are rarer in good texts.
MAX_REPEATED_CHARS = {5: 0.15, 7: 0.13, 10: 0.1}
#: Good short texts repeat one line of three.
MAX_REPEATED_LINES = 0.35
MAX_REPEATED_LINE_CHARS = 0.2
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    repeated = again.copy()
    repeated[order[:-1][same]] = True
    return repeated, again


def _covered(first: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Words that lie in any run of ``n`` words beginning at ``first``."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + n, -1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: pd.Series) -> pd.DataFrame:
    """Counts and repetition shares of each text."""
    w = Words(texts)
    n, docs = len(w.hash), w.n_docs
    chars = np.concatenate(([0], np.cumsum((w.data & 0xC0) != 0x80)))
    word_chars = chars[w.end] - chars[w.start]
    total_chars = np.bincount(w.doc, word_chars, docs)
    symbols = np.concatenate(([0], np.cumsum(SYMBOLS[w.data])))[w.text_start]
    out = {"n_words": w.count, "word_chars": total_chars, "n_symbols": np.diff(symbols)}

    line_end = np.flatnonzero(w.data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    words_before = np.searchsorted(w.start, np.concatenate((line_start, line_end)))
    full = words_before[:len(line_start)] < words_before[len(line_start):]
    line_start, line_end = line_start[full], line_end[full]
    line_doc = np.searchsorted(w.text_start, line_start, "right") - 1
    salt = mix(np.arange(docs, dtype=U64))
    _, again = _repeats(run_hashes(w.data, line_start, line_end) ^ salt[line_doc])
    out["n_dup_lines"] = np.bincount(line_doc[again], minlength=docs)
    line_chars = chars[line_end] - chars[line_start]
    share = lambda part, whole: part / np.maximum(whole, 1)
    out["repeated_lines"] = share(out["n_dup_lines"], np.bincount(line_doc, minlength=docs))
    out["repeated_line_chars"] = share(np.bincount(line_doc[again], line_chars[again], docs),
                                       np.bincount(line_doc, line_chars, docs))

    first, grams = w.grams(3)
    repeated, _ = _repeats(grams ^ salt[w.doc[first]])
    out["n_repeat_words"] = np.bincount(w.doc[_covered(first[repeated], 3, n)], minlength=docs)
    for k in MAX_REPEATED_CHARS:
        first, grams = w.grams(k)
        _, again = _repeats(grams ^ salt[w.doc[first]])
        inside = _covered(first[again], k, n)
        out[f"repeated_chars_{k}"] = share(np.bincount(w.doc[inside], word_chars[inside], docs), total_chars)
    return pd.DataFrame(out)


def _measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames, "text"):
        yield measure(frame["text"]).assign(doc_id=frame["doc_id"].to_numpy())


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and judge it by the rules above.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (words in three-word runs found twice or
    more), ``base_failed`` (fewer than 50 words, or more than half of them
    repeated), ``kept`` and the measured shares. Null and empty texts have no
    words and fail. Repeated rows are judged one by one.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["repeated_lines", "repeated_line_chars", *(f"repeated_chars_{k}" for k in MAX_REPEATED_CHARS)]
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(
        [f"{c} long" for c in counts] + [f"{c} double" for c in shares])
    words = F.col("n_words")
    failed = (words < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_WORDS * words)
    good = ~failed & (F.col("repeated_lines") <= MAX_REPEATED_LINES)
    good &= (F.col("repeated_line_chars") <= MAX_REPEATED_LINE_CHARS)
    for k, most in MAX_REPEATED_CHARS.items():
        good &= F.col(f"repeated_chars_{k}") <= most
    return docs.mapInPandas(_measured, schema).select(
        "doc_id", *counts, failed.alias("base_failed"), good.alias("kept"), *shares)
