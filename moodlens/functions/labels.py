"""Parsing of class labels and predictions written as text.

Corpus labels come from CSV files in several conventions: ``0``/``1`` and, for
some sources, ``4`` for the positive class. Logged predictions and hand labels
are ``0``/``1`` or ``0.0``/``1.0``. Everything else (``NaN``, words, exponents,
empty strings, null) is unusable and maps to null, never to an exception, so a
single dirty row cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens.functions.text import trim_edges

# A plain decimal number: optional sign, ASCII digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Corpus label codes: 0 is negative; 1, and 4 in some sources, are positive.
NEGATIVE_CODES = (0.0,)
POSITIVE_CODES = (1.0, 4.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_value(c: Column | str) -> Column:
    """The trimmed string read as a plain decimal number, else null."""
    s = trim_edges(_col(c))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def corpus_label(c: Column | str) -> Column:
    """Raw corpus label to class: 0 -> 0.0; 1 or 4 -> 1.0; anything else null."""
    v = numeric_value(c)
    return (
        F.when(v.isin(*NEGATIVE_CODES), F.lit(0.0))
        .when(v.isin(*POSITIVE_CODES), F.lit(1.0))
        .otherwise(F.lit(None).cast("double"))
    )


def binary_class(c: Column | str) -> Column:
    """A prediction or hand-label string to 0.0 / 1.0 when it reads as 0 or 1."""
    v = numeric_value(c)
    return (
        F.when(v == 0.0, F.lit(0.0))
        .when(v == 1.0, F.lit(1.0))
        .otherwise(F.lit(None).cast("double"))
    )
