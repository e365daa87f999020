"""Column expressions shared by the operators."""

from vitrine.functions.dates import parse_sale_date, parse_sale_date_strict
from vitrine.functions.money import money_sum, nan_to_null, round_cents, safe_ratio
from vitrine.functions.text import strip_space, text_or_nan, title_case_words

__all__ = [
    "money_sum", "nan_to_null", "parse_sale_date",
    "parse_sale_date_strict", "round_cents", "safe_ratio", "strip_space",
    "text_or_nan", "title_case_words",
]
