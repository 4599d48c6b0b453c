"""Column expressions shared by the claims operators (all JVM-side)."""

from claimlens.functions.classify import PAYER_TYPES, age_band, payer_type
from claimlens.functions.money import MONEY, is_plain_decimal, parse_money
from claimlens.functions.rounding import (
    ratio_half_even, ratio_half_up, round_money)
from claimlens.functions.text import blank_to_null, is_blank, landed_name
from claimlens.functions.time import (
    age_calendar, age_elapsed, date_start_seconds, fractional_days_between,
    parse_date, parse_utc_timestamp, truncating_div, utc_date, whole_days_between)

__all__ = [
    "age_calendar", "age_elapsed", "fractional_days_between", "truncating_div", "utc_date",
    "MONEY", "PAYER_TYPES", "age_band", "blank_to_null", "date_start_seconds",
    "is_blank", "is_plain_decimal", "landed_name", "parse_date", "parse_money",
    "parse_utc_timestamp", "payer_type", "ratio_half_even", "ratio_half_up",
    "round_money", "whole_days_between",
]
