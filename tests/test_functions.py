"""Column expressions on small rows built here, including odd values."""

import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyfact.functions.expressions import (
    cancellation_reason,
    clock_hour,
    delay_category,
    iso_weekday,
    parse_flight_date,
    round_ratio,
    row_mean,
    season,
    valid_hhmm,
)


def _exact(n, d):
    q = Fraction(n) / Fraction(d) * 100
    sign = -1 if q < 0 else 1
    r = (abs(Decimal(q.numerator) / Decimal(q.denominator))).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return sign * float(r) / 100


def test_round_ratio_matches_exact_rounding(spark):
    cases = [(1005, 100000), (-125, 100000), (1, 3), (2, 3), (1, 8), (-1, 8), (0, 5), (5, 0), (None, 4), (7, None)]
    cases += [(n, d) for n in range(-300, 301, 7) for d in (1, 3, 7, 8, 40, 400, 999, 4000)]
    cases += [(123456789012, 7), (10**15 + 1, 3), (1, 200000), (3, 200000)]
    df = spark.createDataFrame(cases, "n long, d long").withColumn("r", round_ratio(F.col("n") / 100, "d"))
    for row in df.collect():
        if row.n is None or row.d is None or row.d == 0:
            assert row.r is None
        else:
            assert row.r == pytest.approx(_exact(Fraction(row.n, 100), row.d), abs=1e-12), (row.n, row.d)


def test_round_ratio_on_sums_of_doubles(spark):
    # Means of whole minutes: 1.005 and -0.125 sit exactly on a half.
    df = spark.createDataFrame([(201.0, 200), (-25.0, 200), (1.0, 2)], "s double, n long")
    got = [r[0] for r in df.select(round_ratio("s", "n")).collect()]
    assert got == pytest.approx([1.01, -0.13, 0.5])


def test_parse_flight_date_is_strict(spark):
    texts = ["2020-01-05", "2021-02-30", "0000-00-00", "01/05/2020", "2020/01/05", "2020-01-05 ", " 2020-01-05",
             "2020-1-5", "2020-02-29", "2019-02-29", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_flight_date("t")).collect()]
    assert got == [datetime.date(2020, 1, 5), None, None, None, None, None, None, None,
                   datetime.date(2020, 2, 29), None, None, None]


def test_clock_functions(spark):
    df = spark.createDataFrame([(930.0,), (975.0,), (5.0,), (2400.0,), (2359.0,), (float("nan"),), (-5.0,), (12.5,)],
                               "t double")
    rows = df.select(clock_hour("t"), valid_hhmm("t", True), valid_hhmm("t", False)).collect()
    assert [r[0] for r in rows[:5]] == [9, 9, 0, 24, 23]
    assert [r[1] for r in rows] == [True, False, True, True, True, False, False, False]
    assert [r[2] for r in rows] == [True, False, True, False, True, False, False, False]


def test_labels_and_means(spark):
    df = spark.createDataFrame(
        [(12, "A", 0.0, 10.0, None), (3, "Un", 15.0, None, None), (7, "Z", 60.0, None, 4.0), (None, None, -3.0, 1.0, 2.0)],
        "m int, code string, total double, a double, b double",
    )
    rows = df.select(season("m"), cancellation_reason("code"), delay_category("total"), row_mean("a", "b")).collect()
    assert [r[0] for r in rows] == ["Invierno", "Primavera", "Verano", "Otoño"]
    assert [r[1] for r in rows] == ["Problemas con la aerolínea", "Desconocido", "Indefinido", "Indefinido"]
    assert [r[2] for r in rows] == ["Sin Retraso", "Retraso Leve", "Retraso Moderado", "Retraso Leve"]
    assert [r[3] for r in rows] == [10.0, None, 4.0, 1.5]


def test_iso_weekday(spark):
    df = spark.createDataFrame([(datetime.date(2020, 1, 5),), (datetime.date(2020, 3, 2),)], "d date")
    assert [r[0] for r in df.select(iso_weekday("d")).collect()] == [7, 1]
