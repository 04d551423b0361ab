"""Column expressions: parsers, flags, band labels and rounding helpers.

All are native Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from venuelens.functions.bands import (
    band, business_model, grade_band, menu_complexity, price_tier, rating_tier)
from venuelens.functions.numeric import (
    avg_half_up, cost_per_cuisine, line_revenue, round_half_even, round_half_up,
    scale_values)
from venuelens.functions.text import (
    coerce_count, cuisine_tokens, first_token, parse_cost, parse_cost_decimal,
    parse_number, parse_rating, parse_rating_prefix, parse_rating_suffix,
    plain_number_text, presence_flag, strip, token_count, yes_flag)

__all__ = [
    "band", "business_model", "grade_band", "menu_complexity", "price_tier", "rating_tier",
    "avg_half_up", "cost_per_cuisine", "line_revenue", "round_half_even", "round_half_up",
    "scale_values", "coerce_count", "cuisine_tokens", "first_token", "parse_cost",
    "parse_cost_decimal", "parse_number", "parse_rating", "parse_rating_prefix",
    "parse_rating_suffix", "plain_number_text", "presence_flag", "strip", "token_count",
    "yes_flag",
]
