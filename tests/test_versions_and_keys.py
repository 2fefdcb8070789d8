"""Laws of the correction log and the dimension keys of flights."""

import math

from pyspark.sql import functions as F
from skyfact.operators.quality import flight_correction_log
from skyfact.schema import NATURAL_FLIGHT_KEY
from skyfact.sources.tables import flight_records
from tests.conftest import data_root

FOLDER = f"{data_root()}/odd"


def _value(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_changes_lead_from_the_first_version_to_the_last(spark):
    raw = flight_records(spark, FOLDER)
    versions = {}
    for r in sorted(raw.collect(), key=lambda r: (r.src_file, r.row_idx)):
        versions.setdefault(tuple(r[c] for c in NATURAL_FLIGHT_KEY), []).append(r.asDict())
    log = {}
    for r in flight_correction_log(raw).collect():
        new = r.texto_nuevo if r.numero_nuevo is None else r.numero_nuevo
        log.setdefault(r.row_idx, {})[r.columna] = new
    assert log
    for records in versions.values():
        state = dict(records[0])
        for later in records[1:]:
            state |= log.get(later["row_idx"], {})
        assert {c: _value(v) for c, v in state.items() if c not in ("row_idx", "src_file")} == {
            c: _value(v) for c, v in records[-1].items() if c not in ("row_idx", "src_file")
        }


def test_versions_of_a_large_key_are_split(spark):
    raw = flight_records(spark, FOLDER)
    plain, split = (flight_correction_log(raw, n).collect() for n in (1000, 2))
    assert sorted(map(str, plain)) == sorted(map(str, split))
