"""Column expressions with the rounding, date and text rules of the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Money is kept as a decimal until the final rounding, which is
half away from zero (Spark's ``round`` on decimals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the activity status.
ACTIVE = "Active"
INACTIVE = "Inactive"

# Salutation prefix used when a contact has no title.
NO_TITLE_GREETING = "Dear "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def addressing_title(title: str | Column = "title", last: str | Column = "last_name") -> Column:
    """``<title> <last>`` when the title is not NULL (an empty title keeps its
    space), otherwise ``Dear <last>``."""
    title_c, last_c = _col(title), _col(last)
    return F.when(title_c.isNotNull(), F.concat(title_c, F.lit(" "), last_c)).otherwise(
        F.concat(F.lit(NO_TITLE_GREETING), last_c)
    )


def money_3(amount: str | Column) -> Column:
    """Exact decimal sum rounded half away from zero to 3 places, as decimal(38,3)."""
    return F.round(F.sum(_col(amount)), 3).cast("decimal(38,3)")


def whole_amount(amount: str | Column) -> Column:
    """Exact decimal sum rounded half away from zero to a whole number, as bigint."""
    return F.round(F.sum(_col(amount)), 0).cast("bigint")


def month_end(ts: str | Column) -> Column:
    """Last day of the month of the timestamp's date."""
    return F.last_day(_col(ts).cast("date"))


def days_before(ts: str | Column, days: int) -> Column:
    """The timestamp minus exactly ``days`` x 24 hours, time of day kept."""
    return _col(ts) - F.make_dt_interval(F.lit(days))


def days_after(ts: str | Column, days: int) -> Column:
    """The timestamp plus exactly ``days`` x 24 hours, time of day kept."""
    return _col(ts) + F.make_dt_interval(F.lit(days))


def active_since(last_order_ts: str | Column, as_of: Column, days: int = 365) -> Column:
    """'Active' when the last order is at or after ``as_of`` minus ``days``;
    'Inactive' otherwise, including a NULL last order."""
    return F.when(_col(last_order_ts) >= days_before(as_of, days), F.lit(ACTIVE)).otherwise(
        F.lit(INACTIVE)
    )


def address_number(line: str | Column = "address_line1") -> Column:
    """Text before the first space of the line; '' without a space."""
    line_c = _col(line)
    pos = F.instr(line_c, " ")
    return F.when(line_c.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(pos == 0, F.lit("")).otherwise(F.substring(line_c, F.lit(1), pos - 1))
    )


def address_street(line: str | Column = "address_line1") -> Column:
    """Text after the first space of the line; the whole line without a space."""
    line_c = _col(line)
    pos = F.instr(line_c, " ")
    return F.when(pos == 0, line_c).otherwise(F.substr(line_c, pos + 1))


def ratio_rounded(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` in exact
    decimal arithmetic, returned as double; NULL for a zero denominator."""
    num = _col(numerator).cast("decimal(20,0)")
    den = F.nullif(_col(denominator).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(num / den, places).cast("double")


def is_padded(text: str | Column) -> Column:
    """True when the text has white space, Unicode spaces included, at either end."""
    t = _col(text)
    return t.rlike(r"(?U)^\s") | t.rlike(r"(?U)\s$")


def has_non_ascii(text: str | Column) -> Column:
    """True when the text holds a character above U+007F."""
    return _col(text).rlike("[^\\x00-\\x7F]")
