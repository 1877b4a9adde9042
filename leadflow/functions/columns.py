"""Column expressions with the arithmetic the reports need.

The reports reproduce integer SQL arithmetic exactly: integer division
truncates, the mean of integers is a truncated integer, and two-decimal
percentages round half away from zero. Keeping these rules in one module means
a change of convention is a single edit. Every divisor is guarded: a zero or
NULL divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from leadflow.functions.vocabulary import CONVERSION_REASON, FUNNEL_STAGES, REASON_PRIORITY, SUCCESSFUL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    return _div(_col(numerator), _col(denominator))


def _div(n: Column, d: Column) -> Column:
    # CASE evaluates the division only for rows with a non-zero divisor, so the
    # ANSI divide-by-zero error cannot fire.
    return F.when(d != 0, F.call_function("div", n.cast("long"), d.cast("long")))


def whole_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part div whole``: a whole percentage, truncated; NULL on a zero whole."""
    return _div(F.lit(100) * _col(part).cast("long"), _col(whole))


def percent_2dp(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places, as a double.

    Computed in integer arithmetic, ``(20000 * part + whole) div (2 * whole)``
    hundredths, so no intermediate rounding can shift a value that lies close
    to a half. Parts and wholes are non-negative counts. NULL on a zero whole.
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    hundredths = F.when(w != 0, F.call_function("div", p * 20000 + w, w * 2))
    return (hundredths / F.lit(100)).cast("double")


def truncated_mean(c: Column | str, dtype: DataType | None = None) -> Column:
    """Mean as an aggregate; integral input gives ``sum div count`` (truncated).

    Pass the column's type when it is known; integral and decimal input stay
    exact, anything else falls back to ``avg``. NULL when no value is non-NULL.
    """
    c = _col(c)
    if dtype is None or isinstance(dtype, (IntegralType, DecimalType)):
        if isinstance(dtype, DecimalType):
            return F.avg(c)
        return _div(F.sum(c), F.count(c))
    return F.avg(c)


def day_difference(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed; dates or timestamps)."""
    return F.datediff(_col(end), _col(start))


def successful_call(status: Column | str = "call_status") -> Column:
    """True for a call whose status is exactly 'successful'."""
    return _col(status) == F.lit(SUCCESSFUL)


def conversion_call(status: Column | str = "call_status", reason: Column | str = "call_reason") -> Column:
    """True for a successful call whose reason is exactly 'successful_conversion'."""
    return successful_call(status) & (_col(reason) == F.lit(CONVERSION_REASON))


def reason_rank(reason: Column | str = "call_reason", unlisted: int = 9) -> Column:
    """Priority 1-8 of a call reason; any other or NULL reason gets ``unlisted``."""
    r = _col(reason)
    expr = None
    for rank, value in enumerate(REASON_PRIORITY, start=1):
        expr = F.when(r == value, rank) if expr is None else expr.when(r == value, rank)
    return expr.otherwise(unlisted)


def descending_key(c: Column | str, dtype: DataType) -> Column:
    """A number that sorts ascending as ``c`` sorts descending (dates or timestamps)."""
    c = _col(c)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    return -F.unix_micros(c.cast("timestamp"))


def tidy_reason(reason: Column | str) -> Column:
    """A refusal reason with runs of whitespace made one space, trimmed and lower-cased."""
    c = _col(reason)
    return F.lower(F.trim(F.regexp_replace(c, "[ \\t\\r\\n]+", " ")))


def tidy_label(value: Column | str) -> Column:
    """A short label with surrounding spaces removed and lower-cased, so case and spacing variants meet."""
    c = _col(value)
    return F.lower(F.trim(c))


def stage_rank(stage: Column | str = "lead_stage") -> Column:
    """Position 1-4 of a lead stage in the funnel; NULL for any other or NULL stage."""
    c = _col(stage)
    expr = None
    for rank, name in enumerate(FUNNEL_STAGES, start=1):
        expr = F.when(c == name, rank) if expr is None else expr.when(c == name, rank)
    return expr
