"""Comma-joined id lists.

Raw actions carry order and payment ids as text such as ``"4, 9"``,
``"3,,7"`` or ``"n/a"``. The typed form is an array of the items that are
whole numbers after trimming white space, in order, repeats kept; a null list
stays null and an empty string gives an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import as_col

WHOLE_NUMBER = r"^[0-9]+$"


def _items(c) -> Column:
    return F.transform(F.split(as_col(c), ",", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def parse_id_list(c) -> Column:
    """``"4, 9,,n/a"`` -> ``[4, 9]``; null -> null; ``""`` -> ``[]``."""
    c = as_col(c)
    kept = F.filter(_items(c), lambda x: x.rlike(WHOLE_NUMBER))
    # Digit strings beyond the bigint range are junk too.
    return F.filter(F.transform(kept, lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())


def has_junk_item(c) -> Column:
    """True if a non-empty list has an item that is not a whole number.

    An empty item (``"3,,7"``) counts as junk; the empty string as a whole list
    does not. Null for a null list.
    """
    c = as_col(c)
    bad = F.exists(_items(c), lambda x: ~x.rlike(WHOLE_NUMBER) | x.try_cast("bigint").isNull())
    return F.when(c == "", F.lit(False)).otherwise(bad)
