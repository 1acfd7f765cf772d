"""Raw profile positions to the four position groups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position labels and their group. Matching is exact: case, spaces and
# Unicode matter, so "Midfielder", "attack" or "Attack " map to nothing.
POSITION_GROUPS: dict[str, str] = {
    "Attack": "Attack",
    "Attack - Centre-Forward": "Attack",
    "Attack - Left Winger": "Attack",
    "Attack - Right Winger": "Attack",
    "Attack - Second Striker": "Attack",
    "Midfield": "Midfield",
    "Midfield - Attacking Midfield": "Midfield",
    "Midfield - Central Midfield": "Midfield",
    "Midfield - Defensive Midfield": "Midfield",
    "Midfield - Left Midfield": "Midfield",
    "Midfield - Right Midfield": "Midfield",
    "Defender": "Defense",
    "Defender - Centre-Back": "Defense",
    "Defender - Left-Back": "Defense",
    "Defender - Right-Back": "Defense",
    "Defender - Sweeper": "Defense",
    "Goalkeeper": "Goalkeeper",
}

GROUPS: tuple[str, ...] = ("Attack", "Defense", "Goalkeeper", "Midfield")


def position_group(col: Column, mapping: dict[str, str] = POSITION_GROUPS) -> Column:
    """Group of a raw position, null for anything unmapped (a literal map lookup)."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.when(col.isNotNull(), F.try_element_at(lookup, col))
