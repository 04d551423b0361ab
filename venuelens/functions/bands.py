"""Band labels.  The label texts are part of the output and must match exactly."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c, rules: Sequence[tuple[Callable[[Column], Column], str]], default: str | None) -> Column:
    """First matching rule's label; ``default`` otherwise.  Null input gives
    ``default`` unless a rule matches null."""
    c = _col(c)
    expr = None
    for predicate, label in rules:
        expr = F.when(predicate(c), label) if expr is None else expr.when(predicate(c), label)
    return expr.otherwise(default) if default is not None else expr


# Price tier labels per scheme.  'segment' and 'dashboard' put 400 in the
# lowest tier; 'sql' puts it in the middle one.
PRICE_TIER_LABELS = {
    "segment": ("Budget (Under Rs 400)", "Mid-Range (Rs 401 to 800)", "Premium (Above Rs 800)"),
    "dashboard": ("Budget Friendly", "Mid-Range", "Premium"),
    "sql": ("Budget Tier (< 400)", "Mid Tier (400-800)", "Premium Tier (> 800)"),
}


def price_tier(cost, scheme: str = "segment") -> Column:
    low, mid, high = PRICE_TIER_LABELS[scheme]
    if scheme == "sql":
        return band(cost, [(lambda c: c < 400, low), (lambda c: c <= 800, mid)], high)
    return band(cost, [(lambda c: c <= 400, low), (lambda c: c <= 800, mid)], high)


# Rating tier labels, from the highest band down.
RATING_TIER_LABELS = ("High Rated (4.0 to 5.0)", "Average (3.5 to 3.9)", "Low Rated (Below 3.5)")


def rating_tier(rating) -> Column:
    high, mid, low = RATING_TIER_LABELS
    return band(rating, [(lambda c: c >= 4.0, high), (lambda c: c >= 3.5, mid)], low)


# Menu complexity labels by cuisine count.
MENU_COMPLEXITY_LABELS = ("Focused (1-2)", "Standard (3-4)", "Extensive (5+)")


def menu_complexity(cuisine_count) -> Column:
    low, mid, high = MENU_COMPLEXITY_LABELS
    return band(cuisine_count, [(lambda c: c <= 2, low), (lambda c: c <= 4, mid)], high)


# Grade labels with their lower score bounds, highest first.
GRADE_BANDS = ((90, "Grade A"), (75, "Grade B"), (60, "Grade C"))
GRADE_FALLBACK = "Needs Improvement"


def grade_band(score) -> Column:
    c = _col(score)
    rules = [(lambda x, lo=lo: x >= lo, label) for lo, label in GRADE_BANDS]
    return F.when(c.isNotNull(), band(c, rules, GRADE_FALLBACK))


# Operating model per (online ordering, table booking) flag pair.
BUSINESS_MODELS = {
    (1, 1): "Hybrid Full-Service",
    (1, 0): "Delivery-First",
    (0, 1): "Premium Dine-in",
    (0, 0): "Traditional Offline",
}


def business_model(online_flag, booking_flag) -> Column:
    o, b = _col(online_flag), _col(booking_flag)
    return (F.when((o == 1) & (b == 1), BUSINESS_MODELS[(1, 1)])
            .when((o == 1) & (b == 0), BUSINESS_MODELS[(1, 0)])
            .when((o == 0) & (b == 1), BUSINESS_MODELS[(0, 1)])
            .otherwise(BUSINESS_MODELS[(0, 0)]))
