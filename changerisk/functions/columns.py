"""Column expressions shared by the jobs. All of them stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changerisk.config import SECONDS_PER_DAY


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c: str | Column) -> Column:
    """Text flag to 0/1: trimmed, case ignored; true/t/1 -> 1, false/f/0 -> 0, else null."""
    s = F.lower(F.trim(col_(c).cast("string")))
    return (
        F.when(s.isin("true", "t", "1"), F.lit(1))
        .when(s.isin("false", "f", "0"), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def nan_to_null(c: str | Column) -> Column:
    """A NaN double becomes null; every other value is kept."""
    return F.nanvl(col_(c).cast("double"), F.lit(None).cast("double"))


def safe_div(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den, or ``zero`` when den is 0 or null (ANSI-safe)."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if zero is None else F.coalesce(out, F.lit(zero))


def f1(precision: Column, recall: Column) -> Column:
    """Harmonic mean, 0 when both are 0."""
    return safe_div(2 * precision * recall, precision + recall)


def churn(la: str | Column = "la", ld: str | Column = "ld") -> Column:
    """Lines added plus deleted; null if either is null."""
    return col_(la) + col_(ld)


def review_effort(la="la", ld="ld", lt="lt", nf="nf") -> Column:
    """Review effort ``(la + ld) * s / 2`` with ``s = lt * nf``, or 1 when that is 0.

    Null when any input is null; a change with no churn costs 0.
    """
    s = col_(lt) * col_(nf)
    size = F.when(s == 0, F.lit(1.0)).otherwise(s)
    return (col_(la) + col_(ld)) * size / 2.0


def risk_score(prediction="prediction", effort="effort") -> Column:
    """Review priority: ``1 / (effort + 1.000000001)`` for flagged changes, else 0."""
    return (
        F.when(col_(prediction) == 1, 1.0 / (col_(effort) + F.lit(1.000000001)))
        .otherwise(F.lit(0.0))
    )


def stand_in_prediction(la="la", ld="ld") -> Column:
    """A model-free prediction used to exercise the evaluators.

    1 if ``la + 4 * ld >= 300``; null ``la`` or ``ld`` counts as 0.
    """
    score = F.coalesce(col_(la), F.lit(0.0)) + 4 * F.coalesce(col_(ld), F.lit(0.0))
    return (score >= 300).cast("int")


def fix_time(timestamp="timestamp", target="target", daystofix="daystofix") -> Column:
    """Fix time in epoch seconds for defects with a fix delay, else null."""
    return (
        F.when(
            (col_(target) == 1) & col_(daystofix).isNotNull(),
            col_(timestamp).cast("double") + F.lit(float(SECONDS_PER_DAY)) * col_(daystofix),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def month_start(timestamp="timestamp") -> Column:
    """First instant of the UTC calendar month of an epoch-seconds column."""
    return month_of_number(month_number(timestamp))


def month_number(timestamp="timestamp") -> Column:
    """Calendar months since 1970-01 (UTC) of an epoch-seconds column.

    Taken from the UTC day, so the session's time zone doesn't matter.
    """
    day = F.date_from_unix_date(F.floor(col_(timestamp) / SECONDS_PER_DAY).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_of_number(n: str | Column) -> Column:
    """Inverse of :func:`month_number`: the month's first instant as a timestamp."""
    n = col_(n)
    return F.make_timestamp(
        (F.floor(n / 12) + 1970).cast("int"), (F.pmod(n, F.lit(12)) + 1).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    )


def clean_boost(ma: Column, th: float, m: float, l0: float) -> Column:
    """Weight of the clean class: grows when the recent predicted rate exceeds ``th``."""
    return F.when(
        ma > th, 1 + l0 * (F.pow(F.lit(m), ma) - m**th) / (m - m**th)
    ).otherwise(F.lit(1.0))


def defect_boost(ma: Column, th: float, m: float, l1: float) -> Column:
    """Weight of the defect class: grows when the recent predicted rate is below ``th``."""
    return F.when(
        ma < th, 1 + l1 * (F.pow(F.lit(m), F.lit(th) - ma) - 1) / (m**th - 1)
    ).otherwise(F.lit(1.0))
