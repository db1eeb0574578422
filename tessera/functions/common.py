"""Column-expression helpers shared by every domain.

All of them build JVM-side expressions, so they stay inside whole-stage code generation.
Money and percentages are computed in exact decimals and rounded half up, once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight application statuses, in funnel order.
STATUSES = [
    "Applied", "Shortlisted", "Interview Scheduled", "Interviewed",
    "Selected", "Offer Accepted", "Offer Declined", "Rejected",
]
ACCEPTED = "Offer Accepted"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_status(c: str | Column = "status") -> Column:
    """Map a raw status to one of the eight declared names by trimmed, case-insensitive
    match; anything else becomes NULL."""
    key = F.lower(F.trim(col_(c)))
    expr = F.lit(None).cast("string")
    for name in reversed(STATUSES):
        expr = F.when(key == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def dec(c: str | Column, precision: int = 38, scale: int = 0) -> Column:
    return col_(c).cast(f"decimal({precision},{scale})")


def pct(num: str | Column, den: str | Column, scale: int | None = 2,
        out: str | None = None) -> Column:
    """100 * num / den in exact decimal arithmetic, rounded half up to ``scale`` places;
    NULL when ``den`` is 0. Passing ``scale=None`` keeps the unrounded quotient."""
    q = F.try_divide(dec(num, 20, 4) * F.lit(100).cast("decimal(3,0)"), dec(den, 20, 2))
    if scale is not None:
        q = F.round(q, scale)
    return q.cast(out) if out else q


def ratio(num: str | Column, den: str | Column) -> Column:
    """Exact decimal quotient of a decimal by a whole-number denominator (a count), with 18
    decimal places kept; NULL for a zero denominator."""
    return F.try_divide(dec(num, 22, 4), dec(den, 20, 0))


def mean_exact(c: str | Column) -> Column:
    """Mean of a decimal column as an exact decimal quotient (sum / count), so that a later
    half-up rounding is not disturbed by an intermediate rounding of the mean."""
    v = col_(c)
    return ratio(F.sum(v), F.count(v))


def round_to(c: Column, scale: int, out: str) -> Column:
    """Round half up and cast to the declared output type."""
    return F.round(c, scale).cast(out)


def div0(num: Column, den: Column) -> Column:
    """Dashboard division: num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def split_pipe(c: str | Column) -> Column:
    """Raw pieces of a pipe-separated list, as written (no trimming); NULL stays NULL."""
    return F.split(col_(c), r"\|", -1)


def skill_set(c: str | Column) -> Column:
    """Pipe-separated list -> array of trimmed, lower-cased, non-empty pieces."""
    pieces = F.transform(split_pipe(c), lambda s: F.lower(F.trim(s)))
    return F.filter(pieces, lambda s: s != F.lit(""))


def sunday_week_key(ts: str | Column) -> Column:
    """Sunday-based week number ``100 * year(s) + (dayofyear(s) - 1) div 7 + 1`` where ``s`` is
    the Sunday on or before the date (2024-01-01 -> 202353, 2024-01-07 -> 202401)."""
    d = F.to_date(col_(ts))
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("int")


def month_text(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyy-MM")


def month_index(c: str | Column) -> Column:
    """Months since year 0, so differences are 12 * dyear + dmonth."""
    d = col_(c)
    return F.year(d) * 12 + F.month(d)
