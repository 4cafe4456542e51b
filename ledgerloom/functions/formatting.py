"""Number and time formats of the printed check-up.

``format_number`` with a pattern uses Java's ``DecimalFormat``, which rounds
half to even.  Its output uses ``.`` as decimal point and ``,`` for grouping;
``locale_separators`` swaps them for a German layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the printed report: list price, actual price, capacity, quantities.
LIST_PRICE = "0.00"
ACTUAL_PRICE = "0.000"
CAPACITY = "0.##"
QUANTITY = "#,##0.##"
# Patterns of printed times: date, date with minutes (24-hour clock).
DAY = "dd.MM.yyyy"
DAY_TIME = "dd.MM.yyyy HH:mm"


def display_number(c, pattern: str) -> Column:
    """Format a number with a ``DecimalFormat`` pattern (half-even rounding)."""
    return F.call_function("format_number", F.col(c) if isinstance(c, str) else c, F.lit(pattern))


def nonzero_price(c) -> Column:
    """NULL for a price that is zero numerically, whatever its scale."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != 0, col)


def locale_separators(text: Column, decimal: str = ".", grouping: str = ",") -> Column:
    """Swap the separators of formatted text, e.g. ``decimal=','``, ``grouping='.'``."""
    if (decimal, grouping) == (".", ","):
        return text
    return F.translate(text, ".,", decimal + grouping)


def display_time(c, pattern: str = DAY_TIME) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, pattern)
