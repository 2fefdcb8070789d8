"""Run one job over a folder of Parquet tables from the command line.

    python -m skyfact top_airlines /data/tables --show 20
    python -m skyfact fact_vuelos /data/tables --out /warehouse/fact_vuelos
    python -m skyfact --list
    python -m skyfact full_warehouse_run /data/tables --work /warehouse/run \
        --jdbc-url jdbc:postgresql://db/flights --jdbc-property driver=org.postgresql.Driver \
        --jdbc-property user=etl --jdbc-property password=...
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skyfact import jobs
from skyfact.plans import warehouse
from skyfact.session import build_session
from skyfact.sources.csv import read_flight_csv
from skyfact.sources.tables import flight_records


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m skyfact", description="Run one skyfact job.")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("data_dir", nargs="?", help="folder holding flight_records, airport_lookup, carrier_lookup; warehouse_from_csv: folder of delivery CSV files")
    p.add_argument("--out", help="write the result here as Parquet (replacing earlier output)")
    p.add_argument("--target", help="folder for what the job writes, for jobs that write (default: a new work folder)")
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default from the environment")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    p.add_argument("--work", help="full_warehouse_run, warehouse_from_csv: folder for the cleaned table, stage and export")
    p.add_argument("--jdbc-url", help="full_warehouse_run, warehouse_from_csv: database that receives the vuelos table")
    p.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE", help="JDBC connection property")
    a = p.parse_args(argv)
    names = job_names() + ["full_warehouse_run", "warehouse_from_csv"]
    if a.list:
        print("\n".join(sorted(names)))
        return 0
    if a.job not in names or not a.data_dir:
        p.error(f"give a job ({', '.join(sorted(names))}) and a data folder")
    spark = build_session(a.master)
    if a.job in ("full_warehouse_run", "warehouse_from_csv"):
        if not (a.work and a.jdbc_url):
            p.error(f"{a.job} needs --work and --jdbc-url")
        raw = read_flight_csv(spark, a.data_dir) if a.job == "warehouse_from_csv" else flight_records(spark, a.data_dir)
        props = dict(kv.split("=", 1) for kv in a.jdbc_property)
        result = warehouse.full_warehouse_run(spark, raw, a.work, a.jdbc_url, props)
    else:
        job = getattr(jobs, a.job)
        if a.target and "target" not in inspect.signature(job).parameters:
            p.error(f"{a.job} writes nothing, so it takes no --target")
        result = job(spark, a.data_dir, a.target) if a.target else job(spark, a.data_dir)
    if a.out:
        result.write.mode("overwrite").parquet(a.out)
    else:
        result.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
