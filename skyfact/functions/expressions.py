"""Scalar and aggregate column expressions.

Everything here returns a ``Column`` made of Spark built-ins, so it runs
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLIGHT_DATE_FORMAT = "yyyy-MM-dd"
_FLIGHT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flight_date(text: Column | str, fmt: str = FLIGHT_DATE_FORMAT) -> Column:
    """Text to date when it is exactly ``fmt`` and names a real day, else NULL.

    ``try_to_date`` resolves strictly (no Feb 30, no single-digit fields,
    no trailing text); for the default format the text must also have the
    plain ``dddd-dd-dd`` shape, which rules out signed or wider years.
    """
    t = _col(text)
    parsed = F.try_to_date(t, fmt)
    if fmt == FLIGHT_DATE_FORMAT:
        return F.when(t.rlike(_FLIGHT_DATE_SHAPE), parsed)
    return parsed


def is_missing(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating columns: the values a data team calls missing."""
    c = _col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clock_hour(hhmm: Column | str) -> Column:
    """Hour of an HHMM clock number: 930 -> 9, 975 -> 9, 5 -> 0."""
    return F.floor(_col(hhmm) / 100).cast("int")


def valid_hhmm(hhmm: Column | str, allow_2400: bool) -> Column:
    """True when the value is a whole HHMM time: minutes below 60, hours 0-23
    (and exactly 2400 when ``allow_2400``). NaN is never valid."""
    c = _col(hhmm)
    d = c.cast("double")
    whole = (~F.isnan(d)) & (F.floor(d) == d)
    in_day = (d >= 0) & (d <= 2359) & (F.pmod(d, F.lit(100.0)) < 60)
    ok = whole & in_day
    if allow_2400:
        ok = ok | (d == 2400.0)
    return ok


def round_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero,
    as if computed on the exact decimal value rather than a double quotient.

    ``num`` and ``den`` may be any numbers with at most four decimals
    (counts, sums of whole minutes). The quotient is taken in double
    precision, which is exact enough to round correctly unless it lies
    within 1e-6 of a rounding half (or is huge); only those rows take the
    exact path, decimal remainder arithmetic, so 1.005 rounds to 1.01 and a
    value a hair below a half never rounds up. NULL when ``den`` is 0 or
    NULL.
    """
    num, den = _col(num), _col(den)
    p = 10**places
    q = num.cast("double") * F.lit(float(p)) / den.cast("double")
    aq = F.abs(q)
    off_half = F.abs(aq - F.floor(aq) - F.lit(0.5))
    fast = F.signum(q) * F.floor(aq + F.lit(0.5)) / F.lit(float(p))
    a = F.abs(num).cast("decimal(38,4)")
    d = den.cast("decimal(38,4)")
    x = a * F.lit(2 * p) + d
    y = d * F.lit(2)
    k = ((x - x % y) / y).cast("long")
    exact = (F.signum(num).cast("long") * k).cast("double") / F.lit(float(p))
    return F.when(den > 0, F.when((aq < F.lit(1e9)) & (off_half > F.lit(1e-6)), fast).otherwise(exact))


def row_mean(a: Column | str, b: Column | str) -> Column:
    """Mean across two columns, skipping a NULL one; NULL when both are."""
    a, b = _col(a), _col(b)
    return F.coalesce((a + b) / 2, a, b)


def sum_or_zero(c: Column | str) -> Column:
    """Aggregate sum that is 0, not NULL, for a group with no values."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def iso_weekday(d: Column | str) -> Column:
    """Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def season(month: Column | str) -> Column:
    """Season label of a month number; anything else, NULL included, is autumn."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "Invierno")
        .when(m.isin(3, 4, 5), "Primavera")
        .when(m.isin(6, 7, 8), "Verano")
        .otherwise("Otoño")
    )


# Cancellation code -> reason label; any other code is 'Indefinido'.
CANCELLATION_REASONS = {
    "A": "Problemas con la aerolínea",
    "B": "Condiciones climáticas",
    "C": "Problemas del sistema nacional de aviación",
    "D": "Otros",
    "Un": "Desconocido",
}
UNKNOWN_REASON = "Indefinido"


def cancellation_reason(code: Column | str) -> Column:
    """Reason label of a cancellation code."""
    c = _col(code)
    expr = None
    for k, v in CANCELLATION_REASONS.items():
        expr = (F.when(c == k, v) if expr is None else expr.when(c == k, v))
    return expr.otherwise(UNKNOWN_REASON)


def delay_category(total: Column | str) -> Column:
    """Bucket of a delay total: 0, up to 15, up to 60, more."""
    t = _col(total)
    return (
        F.when(t == 0, "Sin Retraso")
        .when(t <= 15, "Retraso Leve")
        .when(t <= 60, "Retraso Moderado")
        .otherwise("Retraso Severo")
    )


def month_index_from_file(src_file: Column | str) -> Column:
    """Year * 12 + month read from a delivery file name ``ontime_YYYY_MM...``."""
    s = _col(src_file)
    y = F.regexp_extract(s, r"ontime_([0-9]{4})_([0-9]{2})", 1)
    m = F.regexp_extract(s, r"ontime_([0-9]{4})_([0-9]{2})", 2)
    return F.when(y != "", y.cast("int") * 12 + m.cast("int"))


def sql_round_ratio(num: str, den: str, places: int = 2) -> str:
    """The same exact rounding as ``round_ratio``, as DuckDB SQL text, for
    the reference queries the tests compare against."""
    p = 10**places
    a = f"CAST(round(abs({num}) * 10000) AS HUGEINT)"
    d = f"CAST(round(({den}) * 10000) AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * (({a} * {2 * p} + {d}) // (2 * {d})) AS DOUBLE)"
        f" / {float(p)} END)"
    )
