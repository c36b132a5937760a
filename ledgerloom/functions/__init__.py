"""Column expressions shared by the operators (keys, money, periods, rules)."""

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.money import cents_to_dollars
from ledgerloom.functions.periods import month_start, quarter_start, year_start

__all__ = ["surrogate_key", "cents_to_dollars", "month_start", "quarter_start", "year_start"]
