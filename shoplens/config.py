"""Job parameters.

The offline reports take one ``Conditions`` record (the filters and sizes a
report run is configured with); the ad jobs take ``AdRules``. Every field has
the value the jobs run with by default, and every job accepts overrides as
keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Conditions:
    """Filters and settings of the offline reports.

    Date bounds apply to the logged ``date`` partition and are inclusive; a
    ``None`` bound is off. An age bound of ``None`` or ``0`` is off. The
    attribute lists are off when ``None``: OR within a list, AND between lists.
    """

    start_date: dt.date | None = dt.date(2026, 4, 7)
    end_date: dt.date | None = dt.date(2026, 4, 11)
    min_age: int | None = 20
    max_age: int | None = 50
    page_flow: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    top_n: int = 10
    sessions_per_category: int = 10
    products_per_area: int = 3
    leading_cities: int = 2
    other_label: str = "其他"  # "other", the label of the remainder share
    professionals: tuple[str, ...] | None = ("engineer", "teacher")
    gender: str | None = "female"
    city_ids: tuple[int, ...] | None = (1, 2, 3, 4, 5)
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = (1, 2, 3)

    def with_(self, **changes) -> "Conditions":
        return replace(self, **changes)


@dataclass(frozen=True)
class AdRules:
    """Settings of the ad-click jobs.

    ``threshold`` clicks by one user on one ad in one day ban the user on all
    ads and days from the next micro-batch on. Days are calendar days of the
    click time in ``zone``.
    """

    threshold: int = 100
    zone: str = "UTC"
    top_ads: int = 3
    retry_window_s: int = 600
    watermark_delay: str = "1 hour"
    min_lateness_s: int = 60
    window_length: str = "3 seconds"
    window_slide: str = "1 second"

    def with_(self, **changes) -> "AdRules":
        return replace(self, **changes)


DEFAULT_CONDITIONS = Conditions()
DEFAULT_AD_RULES = AdRules()
