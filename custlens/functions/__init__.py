"""Column-level expressions: lenient parsing, exact rounding, scoring rules."""

from custlens.functions.dates import utc_date, utc_day_number, utc_month_start
from custlens.functions.numeric import cents, exact_ratio, money_from_cents, rounded_money
from custlens.functions.scoring import frequency_score, rfm_segment
from custlens.functions.text import (
    lenient_decimal,
    lenient_integer,
    lenient_timestamp,
    trim_to_null,
)

__all__ = [
    "cents",
    "exact_ratio",
    "frequency_score",
    "lenient_decimal",
    "lenient_integer",
    "lenient_timestamp",
    "money_from_cents",
    "rfm_segment",
    "rounded_money",
    "trim_to_null",
    "utc_date",
    "utc_day_number",
    "utc_month_start",
]
