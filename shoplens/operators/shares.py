"""Leading contributors of a group as remark text.

For each group, the clicks per city name are summed, the ``k`` largest names
are listed with their shares and the remainder is appended under a fixed
label: ``Alder:50.00%,Birch:25.00%,其他:25.00%``. The remainder is always
present and is computed from integer counts.

The counts arrive already grouped by (group, name), so the list collected per
group holds one entry per distinct name, bounded by the city dimension, never
by the number of clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import percent_text


def counts_by_name(counts: DataFrame, group: Sequence[str], name_col: str, count_col: str,
                   total_col: str = "click_count") -> DataFrame:
    """One row per group with ``total_col`` and ``shares``, the (negative count, name) of each contributor.

    ``counts`` has one row per (group, name) with a positive count.
    """
    shares = F.collect_list(F.struct(F.negative(F.col(count_col)).alias("neg"), F.col(name_col).alias("name")))
    return counts.groupBy(*group).agg(F.sum(count_col).alias(total_col), shares.alias("shares"))


def with_remark(groups: DataFrame, k: int = 2, other_label: str = "其他", total_col: str = "click_count") -> DataFrame:
    """Turn the ``shares`` of ``counts_by_name`` into a ``remark``. Ties among names are broken by name ascending.

    Writing percentages is dear, so drop groups that need no remark first.
    """
    total, lead = F.col(total_col), F.slice(F.array_sort("shares"), 1, k)
    rest = total + F.aggregate(lead, F.lit(0).cast("bigint"), lambda acc, x: acc + x["neg"])
    items = F.transform(lead, lambda x: F.concat(x["name"], F.lit(":"), percent_text(-x["neg"], total)))
    other = F.concat(F.lit(other_label), F.lit(":"), percent_text(rest, total))
    return groups.withColumn("remark", F.array_join(F.concat(items, F.array(other)), ",")).drop("shares")
