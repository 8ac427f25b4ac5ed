"""Column expressions: trimming, blanks, title case, genre families, exact rounding."""

from cadence.functions.columns import col_of, count_where
from cadence.functions.genres import GENRE_FAMILIES, GENRE_GROUPS, genre_group
from cadence.functions.numeric import exact_mean, rounded_ratio
from cadence.functions.text import (
    is_blank,
    is_missing,
    is_missing_value,
    non_empty_trimmed,
    normalise_category,
    title_case,
    trim_spaces,
    unknown_if_missing,
)

__all__ = [
    "GENRE_FAMILIES",
    "GENRE_GROUPS",
    "col_of",
    "count_where",
    "exact_mean",
    "genre_group",
    "is_blank",
    "is_missing",
    "is_missing_value",
    "non_empty_trimmed",
    "normalise_category",
    "rounded_ratio",
    "title_case",
    "trim_spaces",
    "unknown_if_missing",
]
