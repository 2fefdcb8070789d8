"""The command-line runner lists jobs and runs one over a data folder."""

import os

import pytest

from skyfact.__main__ import job_names, main
from skyfact.plans.incremental import read_committed
from tests.conftest import data_root


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(job_names() + ["full_warehouse_run", "warehouse_from_csv"])
    assert {"top_airlines", "fact_vuelos", "clean_flights", "delay_flag_model"} <= set(listed)


def test_runs_a_job_to_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "hours")
    assert main(["delays_by_hour", f"{data_root()}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["hora", "retraso_promedio", "cantidad_vuelos"]


def test_full_run_from_the_command_line(spark, scratch_dir, capsys):
    import uuid

    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex[:8]};create=true"
    args = ["full_warehouse_run", f"{data_root()}/sf0.001", "--work", os.path.join(scratch_dir, "run")]
    args += ["--jdbc-url", url, "--jdbc-property", "driver=org.apache.derby.iapi.jdbc.AutoloadedDriver", "--show", "20"]
    assert main(args) == 0
    out = capsys.readouterr().out
    assert "vuelos" in out and "route_overruns" in out


def test_incremental_load_into_a_named_folder(spark, scratch_dir, capsys):
    target = os.path.join(scratch_dir, "clean")
    for _ in range(2):
        assert main(["incremental_clean_load", f"{data_root()}/sf0.001", "--target", target, "--out", os.path.join(scratch_dir, "out")]) == 0
    rows = spark.read.parquet(os.path.join(scratch_dir, "out"))
    assert rows.count() == rows.select("row_idx").distinct().count() == read_committed(spark, target).count()
    with pytest.raises(SystemExit):
        main(["top_airlines", f"{data_root()}/sf0.001", "--target", target])
