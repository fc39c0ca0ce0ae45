"""Column helpers that read the all-text feed values leniently.

Every raw feed column is text exactly as exported. These helpers turn that
text into typed values with JVM-side expressions only, so they stay inside
whole-stage code generation. Unreadable text becomes null and never fails a
job; the one strict parse is the month, which the feeds always publish well
formed.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no
# exponent, no thousands separator and no decimal comma. Surrounding white
# space is tolerated, as in a lenient SQL cast.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# Characters stripped by ``strip_spaces``: space, tab, line feed, carriage
# return, vertical tab, form feed and no-break space.
WHITESPACE = " \t\n\r\u000b\u000c "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text reads as a plain decimal number."""
    return _col(c).rlike(PLAIN_DECIMAL)


def is_nan_text(c: Column | str) -> Column:
    """True when the text spells NaN (any case)."""
    return F.lower(F.trim(_col(c))) == F.lit("nan")


def as_double(c: Column | str) -> Column:
    """Read text as a double: plain decimals parse, ``NaN`` is NaN, anything else is null."""
    c = _col(c)
    return (
        F.when(is_plain_decimal(c), c.try_cast("double"))
        .when(is_nan_text(c), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def as_int(c: Column | str) -> Column:
    """Read text as an integer count; decimal text is rounded half away from zero.

    ``'12.0'`` gives 12, ``'12.5'`` 13 and ``'12.4999999999'`` 12. Going through a decimal keeps the
    rounding exact, which a double would not.
    """
    c = _col(c)
    return F.when(
        is_plain_decimal(c), F.round(F.trim(c).try_cast("decimal(38,27)"), 0).try_cast("int")
    ).otherwise(F.lit(None).cast("int"))


def month_start(c: Column | str) -> Column:
    """``YYYY-MM`` text to the first day of that month (strict: malformed text fails)."""
    return F.to_date(_col(c), "yyyy-MM")


def month_text(c: Column | str) -> Column:
    """A date to its ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_index(c: Column | str) -> Column:
    """A running month number (year * 12 + month - 1), for range windows over months."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding white space, including tabs and no-break spaces."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Strip surrounding white space and turn the empty result into null."""
    return F.nullif(strip_spaces(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for non-null text that is empty or only white space."""
    c = _col(c)
    return c.isNotNull() & (strip_spaces(c) == F.lit(""))


def null_below(c: Column | str, floor: float) -> Column:
    """Keep a value only when it is at least ``floor`` (inclusive); null otherwise."""
    c = _col(c)
    return F.when(c >= F.lit(floor), c)


def guarded_difference(total: Column | str, part: Column | str) -> Column:
    """``total - part`` when ``part <= total``, else null (also null when either is null)."""
    total, part = _col(total), _col(part)
    return F.when(part <= total, total - part)


def row_sum(cols: list[Column]) -> Column:
    """Sum of several columns in one row; null when any of them is null."""
    return reduce(add, cols)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def on_time_rate(late: Column | str, ran: Column | str) -> Column:
    """One minus late over ran, as a ratio of sums; null when nothing ran."""
    return F.lit(1.0) - ratio(late, ran)


# The same readings in DuckDB SQL, for reference queries that check the Spark
# plans on the same tables. ``{x}`` is the column.
PLAIN_DECIMAL_SQL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"
AS_DOUBLE_SQL = (
    "(CASE WHEN regexp_full_match({x}, '" + PLAIN_DECIMAL_SQL + "') THEN TRY_CAST(trim({x}) AS DOUBLE)"
    " WHEN lower(trim({x})) = 'nan' THEN 'NaN'::DOUBLE END)"
)
AS_INT_SQL = (
    "(CASE WHEN regexp_full_match({x}, '" + PLAIN_DECIMAL_SQL + "')"
    " THEN TRY_CAST(round(TRY_CAST(trim({x}) AS DECIMAL(38,9)), 0) AS INTEGER) END)"
)
WHITESPACE_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))"
STRIP_SQL = "trim({x}, " + WHITESPACE_SQL + ")"


def sql_double(x: str) -> str:
    """DuckDB text of ``as_double`` for column ``x``."""
    return AS_DOUBLE_SQL.format(x=x)


def sql_int(x: str) -> str:
    """DuckDB text of ``as_int`` for column ``x``."""
    return AS_INT_SQL.format(x=x)


def sql_strip(x: str) -> str:
    """DuckDB text of ``strip_spaces`` for column ``x``."""
    return STRIP_SQL.format(x=x)
