"""Column expressions shared by the jobs; all run inside the JVM."""

from tillroll.functions.text import strip_space, clean_description, clean_stock_code
from tillroll.functions.money import round_half_up, div_round, to_money2
from tillroll.functions.calendar import calendar_columns

__all__ = [
    "strip_space",
    "clean_description",
    "clean_stock_code",
    "round_half_up",
    "div_round",
    "to_money2",
    "calendar_columns",
]
