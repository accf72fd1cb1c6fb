"""Column expressions shared by the jobs: text cleaning, date parsing, rounding, draws."""

from dealcraft.functions.dates import (
    DATE_SHIFT_DAYS,
    parse_day_first,
    shifted_day_first,
    year_month,
)
from dealcraft.functions.draws import keyed_choice, keyed_unit_hash
from dealcraft.functions.numbers import (
    clip,
    is_valid_amount,
    nan_to_null,
    percent,
    percent_scaled_first,
    round_half_even,
)
from dealcraft.functions.text import fix_sector, product_key, strip_unicode

__all__ = [
    "DATE_SHIFT_DAYS",
    "clip",
    "fix_sector",
    "is_valid_amount",
    "keyed_choice",
    "keyed_unit_hash",
    "nan_to_null",
    "parse_day_first",
    "percent",
    "percent_scaled_first",
    "product_key",
    "round_half_even",
    "shifted_day_first",
    "strip_unicode",
    "year_month",
]
