"""Text expressions used by cleaning and profiling.

"Trim" everywhere means removing leading and trailing U+0020 spaces only: tabs
and no-break spaces stay, so they remain visible as defects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.columns import col_of

# Title-case word delimiters: ASCII whitespace and ASCII punctuation except
# apostrophe, backtick and equals sign, as character ranges.
TITLE_DELIMITERS = r"\t\n\x0B\f\r !-&(-/:-<>-@\[-_{-~"
_TITLE_PIECES = f"[^{TITLE_DELIMITERS}]+|[{TITLE_DELIMITERS}]"


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(col_of(c))


def is_blank(c: Column | str) -> Column:
    """True when a non-NULL string is empty after trimming spaces."""
    return trim_spaces(c) == F.lit("")


def is_missing(c: Column | str) -> Column:
    """NULL, or empty after trimming spaces. Never NULL itself."""
    col = col_of(c)
    return col.isNull() | (trim_spaces(col) == F.lit(""))


def is_missing_value(c: Column | str, is_text: bool) -> Column:
    """``is_missing`` for text, ``isNull`` for every other type."""
    return is_missing(c) if is_text else col_of(c).isNull()


def non_empty_trimmed(c: Column | str) -> Column:
    """The trimmed value, or NULL when it is NULL or empty."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def normalise_category(c: Column | str) -> Column:
    """Lower-case of the space-trimmed value (the common spelling of a category)."""
    return F.lower(trim_spaces(c))


def unknown_if_missing(c: Column | str, label: str = "unknown") -> Column:
    """``label`` when the value is NULL or blank, else the raw value unchanged."""
    col = col_of(c)
    return F.when(is_missing(col), F.lit(label)).otherwise(col)


def title_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case the first letter of every word.

    A word starts the text or follows a delimiter (ASCII whitespace or ASCII
    punctuation other than ``'``, backtick and ``=``), so ``mary-jane o'neil``
    becomes ``Mary-Jane O'neil`` and ``r&b`` becomes ``R&B``. Spark's ``initcap``
    only breaks on spaces, hence the split into word and delimiter pieces.
    Interpreted higher-order functions run here, which only the small artist
    table pays for.
    """
    pieces = F.regexp_extract_all(F.lower(col_of(c)), F.lit(_TITLE_PIECES), 0)
    capped = F.transform(pieces, lambda p: F.concat(_upper_letter(F.substring(p, 1, 1)), F.substr(p, F.lit(2))))
    return F.array_join(capped, "")


def _upper_letter(ch: Column) -> Column:
    """Upper-case one character without changing the length of the text.

    Full case mapping expands a few letters (``ß`` to ``SS``); those keep a
    single capital where Unicode has one (``ẞ``) and otherwise stay as they are.
    """
    up = F.upper(ch)
    return F.when(ch == F.lit("\u00df"), F.lit("\u1e9e")).when(F.length(up) == 1, up).otherwise(ch)
