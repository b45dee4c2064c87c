"""Display formats for dashboard numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_digits(n: Column) -> Column:
    """An integer in decimal digits with a comma between groups of three, e.g. ``12,345``."""
    return F.format_number(n.cast("bigint"), 0)


def millions(n: Column, places: int = 1) -> Column:
    """A count in millions to ``places`` decimals followed by ``M``, e.g. ``7.9M``."""
    return F.concat(F.format_string(f"%.{places}f", n.cast("double") / F.lit(1_000_000.0)), F.lit("M"))


def deliveries_in_millions(n: Column) -> Column:
    """Deliveries analysed in millions to two places without the suffix, e.g. ``7.93``."""
    return F.format_string("%.2f", n.cast("double") / F.lit(1_000_000.0))


def fixed(x: Column, places: int) -> Column:
    """A number to ``places`` decimals without thousands separators."""
    return F.format_string(f"%.{places}f", x.cast("double"))
