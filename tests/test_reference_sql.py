"""Every job that has reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import os

import pytest

from riverclimate.plans import climate, documents, ecology, forecast, hydrology, network, outages, spatial, surveys
from tests.compare import duck, rows_equal

MODULES = [climate, hydrology, network, spatial, ecology, documents, outages, forecast, surveys]
CASES = [(mod, name) for mod in MODULES for name in sorted(getattr(mod, "REFERENCE_SQL", {}))]
FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, root, folder, mod, name):
    base = os.path.join(root, folder)
    got = getattr(mod, name)(spark, base)
    con = duck(base)
    rel = con.sql(mod.REFERENCE_SQL[name])
    expected = rel.fetchall()
    assert got.columns == [c for c in rel.columns], (got.columns, rel.columns)
    ok, why = rows_equal(got.collect(), expected)
    assert ok, why


# Jobs whose inputs only overlap (recent weather, gauges near sites) in the larger set.
SPARSE = [(climate, "site_climate_join"), (climate, "site_daily_climate"), (climate, "daily_air_envelope"),
          (climate, "hourly_air_envelope"), (climate, "rolling_30_row_air_mean"),
          (forecast, "water_model_training_table"), (forecast, "water_temperature_forecast"),
          (forecast, "walk_forward_backtest"), (forecast, "walk_forward_accuracy"),
          (forecast, "water_species_exposure"), (forecast, "station_air_water_comparison"),
          (forecast, "station_water_heat_days"), (forecast, "thermal_stress_events"), (forecast, "thermal_stress_warnings"),
          (forecast, "warning_track_record"), (outages, "outage_risk_by_weather"), (hydrology, "river_warming_trend")]


@pytest.mark.parametrize("mod,name", SPARSE, ids=[n for _, n in SPARSE])
def test_sparse_jobs_at_larger_scale(spark, root, mod, name):
    base = os.path.join(root, "sf0.1")
    got = getattr(mod, name)(spark, base).collect()
    expected = duck(base).sql(mod.REFERENCE_SQL[name]).fetchall()
    assert len(expected) > 0
    ok, why = rows_equal(got, expected, rel=1e-6)
    assert ok, why
