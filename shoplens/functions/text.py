"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import as_col


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def percent_text(part, whole) -> Column:
    """``part`` of ``whole``, both whole numbers, as percent text with two decimals.

    Rounded half to even from the whole numbers, so ties are exact: 1 of 4000 is
    ``.02%`` and 3 of 4000 ``.08%``. Below 1% there is no digit before the point:
    1/200 -> ``.50%``, 2/3 -> ``66.67%``, 1/1 -> ``100.00%``. Null where ``whole`` is 0.
    """
    part, whole = as_col(part).cast("bigint"), as_col(whole).cast("bigint")
    whole = F.when(whole != 0, whole)
    left = (part % whole) * 10_000
    down = F.floor((part - part % whole) / whole) * 10_000 + F.floor((left - left % whole) / whole)
    twice = (left % whole) * 2
    up = (twice > whole) | ((twice == whole) & (down % 2 == 1))
    parts = (down + up.cast("bigint")).cast("bigint")
    ones = F.floor(parts / 100)
    return F.concat(F.when(ones > 0, ones.cast("string")).otherwise(""), F.lit("."),
                    F.lpad((parts % 100).cast("string"), 2, "0"), F.lit("%"))


def fold_keyword(c) -> Column:
    """Search keyword key: white space trimmed, lower-cased."""
    return F.lower(strip_ws(c))


def space_split_words(c) -> Column:
    """Words of a line split on single spaces; empty pieces dropped.

    Tabs are not separators, and case is kept.
    """
    return F.filter(F.split(as_col(c), " ", -1), lambda w: w != "")


def pack_key(*parts, sep: str = ":") -> Column:
    """Key parts joined by ``sep``, for key-value stores addressed by one string.

    Only for sinks: a separator inside a part would shift the fields when
    unpacked, so reports group by the real columns instead.
    """
    return F.concat_ws(sep, *[as_col(p) for p in parts])


def unpack_key(key, i: int, sep: str = ":") -> Column:
    """Part ``i`` (1-based) of a packed key."""
    return F.split_part(as_col(key), F.lit(sep), F.lit(i))
