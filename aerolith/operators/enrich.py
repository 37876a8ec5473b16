"""Attaching airport and carrier names to aggregated groups.

The joins are left outer equi-joins on exact code text: a NULL code never
matches, an unmatched group keeps one row with a NULL name, and a code
listed k times in a lookup yields k rows.  Lookups are small code lists;
each is broadcast after its size is checked, so the (much larger) group
table is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.schema import LOOKUPS
from aerolith.session import bounded_broadcast, bounded_broadcast_all


def project_lookup(lookup: DataFrame, which: str, code_col: str = "code", name_col: str = "name") -> DataFrame:
    """Keep a lookup's code and name under the column names the gold joins use."""
    key, name_out, _ = LOOKUPS[which]
    return lookup.select(F.col(code_col).alias(key), F.col(name_col).alias(name_out))


def _normalise(c: Column) -> Column:
    return F.upper(F.btrim(c, F.lit(" \t\n\r\f\u000b")))


def attach_name(groups: DataFrame, lookup: DataFrame, which: str, normalise: bool = False,
                checked: bool = False) -> DataFrame:
    """Left-join one lookup's name onto ``groups`` by its key column.

    With ``normalise`` the codes of both sides are compared after trimming
    white space and upper-casing, and the lookup is first reduced to distinct
    (code, name) pairs; the group's key keeps its exact text.  ``checked``
    means the caller has already size-checked (and marked) the lookup.
    """
    key, name_out, _ = LOOKUPS[which]
    side = project_lookup(lookup, which)
    if not normalise:
        return groups.join(side if checked else bounded_broadcast(side), on=key, how="left")
    side = side.select(_normalise(F.col(key)).alias("_code"), F.col(name_out)).where(
        F.col("_code").isNotNull()
    ).distinct()
    joined = groups.join(
        side if checked else bounded_broadcast(side), on=_normalise(groups[key]) == F.col("_code"), how="left"
    )
    return joined.drop("_code")


def attach_names(groups: DataFrame, lookups: dict[str, DataFrame], normalise: bool = False) -> DataFrame:
    """Origin, then destination, then carrier names, as in the gold build."""
    if normalise:
        out = groups
        for which in ("origin", "dest", "carrier"):
            out = attach_name(out, lookups[which], which, normalise=True)
        return out
    small = bounded_broadcast_all({w: lookups[w] for w in ("origin", "dest", "carrier")})
    out = groups
    for which in ("origin", "dest", "carrier"):
        out = attach_name(out, small[which], which, checked=True)
    return out
