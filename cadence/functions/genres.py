"""Genre families used to segment artists.

A genre belongs to a family only on an exact match of its trimmed, lower-cased
spelling; everything else, including NULL, blank and the bare words ``rock``,
``r&b`` and ``world``, is ``Other``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.text import normalise_category

# Genre family -> lower-case genre spellings that belong to it.
GENRE_FAMILIES: dict[str, tuple[str, ...]] = {
    "Pop": ("indie pop", "synthpop", "pop", "latin pop", "dance pop", "jazz pop"),
    "R&B": ("alternative r&b", "neo-soul"),
    "Hip-Hop": ("hip-hop", "alternative hip-hop"),
    "Rock": ("alternative", "indie rock", "pop punk"),
    "Folk": ("folk", "singer-songwriter"),
    "Country": ("country",),
    "Electronic": ("electronic",),
    "World": ("afrobeats",),
}
OTHER_FAMILY = "Other"

# Every value the family column can take.
GENRE_GROUPS: tuple[str, ...] = (*GENRE_FAMILIES, OTHER_FAMILY)


def genre_group(genre: Column | str) -> Column:
    """Family of a raw genre; never NULL."""
    g = normalise_category(genre)
    expr = None
    for family, spellings in GENRE_FAMILIES.items():
        cond = g.isin(*spellings)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(OTHER_FAMILY))
