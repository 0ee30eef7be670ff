"""Column expressions for cleaning and tokenizing message text.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside the JVM (whole-stage codegen where
Spark supports it) and the same expression serves batch tables, streams and the
first stage of a saved ML pipeline.

The cleaning rule, in order:

1. trim: drop every leading and trailing code point U+0000..U+0020 (spaces,
   tabs, line breaks, NUL and other control characters);
2. strip: delete the 32 ASCII punctuation characters, inserting nothing;
3. squeeze: cut every run of two or more equal code points to exactly two,
   except runs of line terminators.

Tokens are the cleaned text lower-cased and split at every single ASCII
whitespace character (space, tab, LF, VT, FF, CR). Empty tokens before or
between separators are kept; empty tokens at the end are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020: what the cleaner trims from both ends.
EDGE_CHARS = "".join(chr(c) for c in range(0x21))

# The 32 ASCII punctuation characters (POSIX [:punct:]), deleted by the cleaner.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Java regex: one ASCII punctuation character.
PUNCT_PATTERN = r"\p{Punct}"

# Java regex: a run of two or more equal code points. "." matches neither the
# line terminators \n, \r, U+0085, U+2028, U+2029, so their runs stay as they are.
REPEAT_PATTERN = r"(.)\1+"

# The token separators: space, tab, LF, VT, FF and CR.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: Column | str) -> Column:
    """Remove leading and trailing code points U+0000..U+0020; null stays null."""
    return F.btrim(_col(c), F.lit(EDGE_CHARS))


def strip_punctuation(c: Column | str) -> Column:
    """Delete every ASCII punctuation character without inserting anything."""
    return F.regexp_replace(_col(c), PUNCT_PATTERN, "")


def squeeze_repeats(c: Column | str) -> Column:
    """Replace each run of 2+ equal code points (not line terminators) by two."""
    return F.regexp_replace(_col(c), REPEAT_PATTERN, "$1$1")


def clean_text(c: Column | str) -> Column:
    """Trim, strip punctuation, then squeeze repeats; null gives null."""
    return squeeze_repeats(strip_punctuation(trim_edges(c)))


def tokenize(cleaned: Column | str) -> Column:
    """Lower-case and split at each single separator, dropping trailing empties.

    ``''`` gives ``['']`` and a text made only of separators gives ``[]``;
    null gives null.
    """
    low = F.lower(_col(cleaned))
    body = F.regexp_replace(low, SEPARATOR_CLASS + r"+\z", "")
    return (
        F.when(low.isNull(), F.lit(None))
        .when((body == "") & (low != ""), F.array().cast("array<string>"))
        .otherwise(F.split(body, SEPARATOR_CLASS, -1))
    )


def text_tokens(c: Column | str) -> Column:
    """Tokens of the raw text: ``tokenize(clean_text(c))``."""
    return tokenize(clean_text(c))


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space, in order.

    Built from ``n`` shifted slices zipped together, so each token array is
    read a fixed number of times however long it is. Pass a column reference
    (tokens already computed in an earlier projection) rather than a whole
    tokenizing expression.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    t = _col(tokens)
    count = F.greatest(F.size(t) - n + 1, F.lit(0))
    shifted = [F.slice(t, k + 1, count).alias(f"t{k}") for k in range(n)]
    zipped = F.arrays_zip(*shifted)
    return F.when(count == 0, F.array().cast("array<string>")).otherwise(
        F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"t{k}"] for k in range(n)]))
    )


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))
