"""Domain-group rules and host-name expressions.

A rule names a group, a literal case-sensitive host suffix, and the number of trailing labels
that name an institution.  Two rule sets are shipped: the ranking rules require the dot before
``ac`` and the total rules do not, so a host such as ``x.kamac.jp`` counts toward the Japanese
total but is never ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GroupRule:
    """Hosts ending in ``suffix`` belong to ``grp``; their institution has ``depth`` labels."""

    grp: str
    suffix: str
    depth: int


# Ranking rules: university hosts of Japan, the UK and the US, with institution depth.
RANKING_RULES: tuple[GroupRule, ...] = (
    GroupRule("JP", ".ac.jp", 3),
    GroupRule("UK", ".ac.uk", 3),
    GroupRule("US", ".edu", 2),
)

# Total rules: the same groups counted without a dot before "ac".
TOTAL_RULES: tuple[GroupRule, ...] = (
    GroupRule("JP", "ac.jp", 3),
    GroupRule("UK", "ac.uk", 3),
    GroupRule("US", ".edu", 2),
)


def rules_array(rules: Sequence[GroupRule]) -> Column:
    """The rules as a literal ``ARRAY<STRUCT<grp, suffix, depth>>`` column."""
    return F.array(
        *[
            F.struct(F.lit(r.grp).alias("grp"), F.lit(r.suffix).alias("suffix"), F.lit(r.depth).alias("depth"))
            for r in rules
        ]
    )


def matching_rules(host: Column, rules: Sequence[GroupRule]) -> Column:
    """The rules whose suffix ``host`` ends with, as an array (empty for a NULL host)."""
    return F.filter(rules_array(rules), lambda r: F.coalesce(F.endswith(host, r["suffix"]), F.lit(False)))


def institution(host: Column, depth: Column | int) -> Column:
    """The last ``depth`` dot-separated labels of ``host``; shorter names stay whole."""
    depth_col = depth if isinstance(depth, Column) else F.lit(depth)
    return F.call_function("substring_index", host, F.lit("."), -depth_col)
