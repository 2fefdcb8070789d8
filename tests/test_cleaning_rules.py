"""Cleaning and quarantine on random rows with NULLs, NaNs, negative values
and malformed dates, checked against the rules stated in plain Python."""

import datetime
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyfact.operators.cleaning import clean_flights, quarantine_rejected_flights

MEASURES = ["DepDelayMinutes", "ArrDelayMinutes", "TaxiOut", "TaxiIn", "CRSElapsedTime", "ActualElapsedTime"]
SCHEMA = (
    "row_idx long, src_file string, FlightDate string, Reporting_Airline string, Origin string, Dest string, "
    "DepTime double, ArrTime double, " + ", ".join(f"{m} double" for m in MEASURES)
)

texts = st.one_of(st.none(), st.sampled_from(["AA", " aa ", "ZZ", "", "Ñú"]))
dates = st.one_of(
    st.none(), st.sampled_from(["2020-01-05", "2021-02-30", "0000-00-00", "01/05/2020", "2020-01-05 ", "2024-02-29"])
)
numbers = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, -0.0, 0.0, 5.0, 975.0, 2400.0]))
records = st.lists(st.tuples(dates, texts, texts, texts, numbers, numbers, *[numbers] * len(MEASURES)), max_size=30)


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _rule(rec):
    date, carrier, origin, dest, dep, arr, *measures = rec
    if any(_missing(v) for v in (date, carrier, origin, dest, dep, arr)):
        return "missing_key"
    if any(_missing(v) or v < 0 for v in measures):
        return "bad_measure"
    return None


def _parsed(text):
    try:
        if len(text) == 10 and text[4] == "-" and text[7] == "-":
            return datetime.date.fromisoformat(text)
    except ValueError:
        pass
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_cleaning_follows_the_rules(spark, recs):
    rows = [(i, f"f{i % 3}", *r) for i, r in enumerate(recs)]
    raw = spark.createDataFrame(rows, SCHEMA)
    kept = {r.row_idx: r for r in clean_flights(raw).collect()}
    rejected = {r.row_idx: r.reject_reason for r in quarantine_rejected_flights(raw).collect()}
    for i, rec in enumerate(recs):
        rule = _rule(rec)
        if rule is None:
            assert i in kept and i not in rejected
            row = kept[i]
            assert row.FlightDate == _parsed(rec[0])
            assert row.DuracionVuelo == rec[5] - rec[4]
            assert row.RetrasoImportante == (1 if rec[6] > 15 else 0)
            assert row.Reporting_Airline == rec[1]
        else:
            assert i not in kept and rejected[i] == rule
