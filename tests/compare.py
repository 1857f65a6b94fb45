"""Comparing a Spark result with an independent DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["hydro_stations", "hydro_measures", "hydro_readings", "river_links", "survey_counts", "survey_sites", "thermal_tolerance", "interruptions", "catchment_shapes",
          "station_catchments", "met_sites", "site_temperature", "site_precipitation", "fish_species",
          "population_runs", "power_faults", "documents"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), f"{x:.4e}" if isinstance(x, float) else str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-7):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""
