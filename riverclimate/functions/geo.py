"""Geodesy as Spark column expressions.

Everything here builds ``Column`` trees, so the arithmetic runs inside the JVM
under whole-stage code generation; no Python runs per row.

Projection to the British National Grid (EPSG:27700) follows the method
published by Ordnance Survey in *A Guide to Coordinate Systems in Great
Britain*: WGS84 geodetic -> cartesian -> 7-parameter Helmert shift to OSGB36 ->
geodetic on the Airy 1830 ellipsoid -> transverse Mercator.  The Helmert step
is good to a few metres absolute; local distances are far better, as the
error is nearly constant over a region.

The long formulas are evaluated in stages.  Each stage's outputs are packed in
a struct, so a value such as ``sin(phi)`` is computed once per stage rather
than re-expanded into every place it is used.  The same stages run on row
columns (``with_osgb``) and on arrays of points (``osgb_array``), the latter
through ``transform`` so a polygon's vertices never leave their row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius (IUGG) used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8

# WGS84 ellipsoid.
_WGS84_A = 6378137.0
_WGS84_F = 1 / 298.257223563
_WGS84_E2 = _WGS84_F * (2 - _WGS84_F)

# Airy 1830 ellipsoid and the National Grid's transverse Mercator parameters
# (scale on central meridian, true origin 49N 2W, false origin offsets).
_AIRY_A = 6377563.396
_AIRY_B = 6356256.909
_AIRY_E2 = 1 - (_AIRY_B ** 2) / (_AIRY_A ** 2)
_F0 = 0.9996012717
_PHI0 = math.radians(49.0)
_LAM0 = math.radians(-2.0)
_E0 = 400000.0
_N0 = -100000.0
_N = (_AIRY_A - _AIRY_B) / (_AIRY_A + _AIRY_B)

# Helmert transformation WGS84 -> OSGB36: translations in metres, scale in
# parts per million, rotations in arc-seconds.
_TX, _TY, _TZ = -446.448, 125.157, -542.060
_S_PPM = 20.4894
_RX_SEC, _RY_SEC, _RZ_SEC = -0.1502, -0.2470, -0.8421

Getter = Callable[[str], Column]
Stage = Callable[[Getter], dict]


def _sec_to_rad(s: float) -> float:
    return math.radians(s / 3600.0)


def _meridional_arc(phi: Column) -> Column:
    n, n2, n3 = _N, _N ** 2, _N ** 3
    d = phi - _PHI0
    s = phi + _PHI0
    return _AIRY_B * _F0 * (
        (1 + n + 1.25 * n2 + 1.25 * n3) * d
        - (3 * n + 3 * n2 + 21.0 / 8 * n3) * F.sin(d) * F.cos(s)
        + (15.0 / 8 * n2 + 15.0 / 8 * n3) * F.sin(2 * d) * F.cos(2 * s)
        - (35.0 / 24 * n3) * F.sin(3 * d) * F.cos(3 * s)
    )


def _geodetic_to_cartesian(a: float, e2: float) -> Stage:
    def stage(g: Getter) -> dict:
        phi = F.radians(g("lat"))
        lam = F.radians(g("lon"))
        nu = a / F.sqrt(1 - e2 * F.pow(F.sin(phi), 2))
        return {
            "x": nu * F.cos(phi) * F.cos(lam),
            "y": nu * F.cos(phi) * F.sin(lam),
            "z": (1 - e2) * nu * F.sin(phi),
        }
    return stage


def _helmert(sign: float) -> Stage:
    tx, ty, tz = sign * _TX, sign * _TY, sign * _TZ
    s = sign * _S_PPM * 1e-6
    rx, ry, rz = (sign * _sec_to_rad(v) for v in (_RX_SEC, _RY_SEC, _RZ_SEC))

    def stage(g: Getter) -> dict:
        x, y, z = g("x"), g("y"), g("z")
        return {
            "x": tx + (1 + s) * x - rz * y + ry * z,
            "y": ty + rz * x + (1 + s) * y - rx * z,
            "z": tz - ry * x + rx * y + (1 + s) * z,
        }
    return stage


def _cartesian_to_geodetic_start(e2: float) -> Stage:
    def stage(g: Getter) -> dict:
        x, y, z = g("x"), g("y"), g("z")
        p = F.sqrt(x * x + y * y)
        return {"p": p, "z": z, "lam": F.atan2(y, x), "phi": F.atan2(z, p * (1 - e2))}
    return stage


def _cartesian_to_geodetic_step(a: float, e2: float) -> Stage:
    def stage(g: Getter) -> dict:
        phi, p, z = g("phi"), g("p"), g("z")
        sphi = F.sin(phi)
        nu = a / F.sqrt(1 - e2 * sphi * sphi)
        return {"p": p, "z": z, "lam": g("lam"), "phi": F.atan2(z + e2 * nu * sphi, p)}
    return stage


def _to_degrees(g: Getter) -> dict:
    return {"lon": F.degrees(g("lam")), "lat": F.degrees(g("phi"))}


def _tm_prepare(g: Getter) -> dict:
    phi = g("phi")
    sphi = F.sin(phi)
    w = 1 - _AIRY_E2 * sphi * sphi
    nu = _AIRY_A * _F0 / F.sqrt(w)
    rho = _AIRY_A * _F0 * (1 - _AIRY_E2) / F.pow(w, 1.5)
    return {
        "sphi": sphi, "cphi": F.cos(phi), "tphi": F.tan(phi), "nu": nu, "rho": rho,
        "m": _meridional_arc(phi), "dl": g("lam") - _LAM0,
    }


def _tm_finish(g: Getter) -> dict:
    sphi, cphi, t, nu, rho, m, dl = (g(k) for k in ("sphi", "cphi", "tphi", "nu", "rho", "m", "dl"))
    eta2 = nu / rho - 1
    t2 = t * t
    c3 = cphi * cphi * cphi
    c5 = c3 * cphi * cphi
    i = m + _N0
    ii = nu / 2 * sphi * cphi
    iii = nu / 24 * sphi * c3 * (5 - t2 + 9 * eta2)
    iiia = nu / 720 * sphi * c5 * (61 - 58 * t2 + t2 * t2)
    iv = nu * cphi
    v = nu / 6 * c3 * (nu / rho - t2)
    vi = nu / 120 * c5 * (5 - 18 * t2 + t2 * t2 + 14 * eta2 - 58 * t2 * eta2)
    dl2 = dl * dl
    return {
        "e": _E0 + iv * dl + v * dl2 * dl + vi * dl2 * dl2 * dl,
        "n": i + ii * dl2 + iii * dl2 * dl2 + iiia * dl2 * dl2 * dl2,
    }


def _inverse_tm_start(g: Getter) -> dict:
    return {"e": g("e"), "n": g("n"), "phi": (g("n") - _N0) / (_AIRY_A * _F0) + _PHI0}


def _inverse_tm_step(g: Getter) -> dict:
    phi, n = g("phi"), g("n")
    return {"e": g("e"), "n": n, "phi": phi + (n - _N0 - _meridional_arc(phi)) / (_AIRY_A * _F0)}


def _inverse_tm_finish(g: Getter) -> dict:
    phi = g("phi")
    sphi = F.sin(phi)
    w = 1 - _AIRY_E2 * sphi * sphi
    nu = _AIRY_A * _F0 / F.sqrt(w)
    rho = _AIRY_A * _F0 * (1 - _AIRY_E2) / F.pow(w, 1.5)
    eta2 = nu / rho - 1
    t = F.tan(phi)
    t2 = t * t
    t4 = t2 * t2
    sec = 1 / F.cos(phi)
    de = g("e") - _E0
    de2 = de * de
    nu3 = nu * nu * nu
    nu5 = nu3 * nu * nu
    vii = t / (2 * rho * nu)
    viii = t / (24 * rho * nu3) * (5 + 3 * t2 + eta2 - 9 * t2 * eta2)
    ix = t / (720 * rho * nu5) * (61 + 90 * t2 + 45 * t4)
    x = sec / nu
    xi = sec / (6 * nu3) * (nu / rho + 2 * t2)
    xii = sec / (120 * nu5) * (5 + 28 * t2 + 24 * t4)
    xiia = sec / (5040 * nu5 * nu * nu) * (61 + 662 * t2 + 1320 * t4 + 720 * t4 * t2)
    phi_out = phi - vii * de2 + viii * de2 * de2 - ix * de2 * de2 * de2
    lam_out = _LAM0 + x * de - xi * de2 * de + xii * de2 * de2 * de - xiia * de2 * de2 * de2 * de
    return {"lat": F.degrees(phi_out), "lon": F.degrees(lam_out)}


_FORWARD: list[Stage] = [
    _geodetic_to_cartesian(_WGS84_A, _WGS84_E2),
    _helmert(1.0),
    _cartesian_to_geodetic_start(_AIRY_E2),
    _cartesian_to_geodetic_step(_AIRY_A, _AIRY_E2),
    _cartesian_to_geodetic_step(_AIRY_A, _AIRY_E2),
    _cartesian_to_geodetic_step(_AIRY_A, _AIRY_E2),
    _tm_prepare,
    _tm_finish,
]

_INVERSE: list[Stage] = (
    [_inverse_tm_start] + [_inverse_tm_step] * 6 + [
        _inverse_tm_finish,
        _geodetic_to_cartesian(_AIRY_A, _AIRY_E2),
        _helmert(-1.0),
        _cartesian_to_geodetic_start(_WGS84_E2),
        _cartesian_to_geodetic_step(_WGS84_A, _WGS84_E2),
        _cartesian_to_geodetic_step(_WGS84_A, _WGS84_E2),
        _cartesian_to_geodetic_step(_WGS84_A, _WGS84_E2),
        _to_degrees,
    ])


def _pack(fields: dict) -> Column:
    return F.struct(*[c.alias(k) for k, c in fields.items()])


def _run_on_columns(df: DataFrame, stages: list[Stage], inputs: dict, outputs: dict) -> DataFrame:
    tmp = "__geo_stage"
    df = df.withColumn(tmp, _pack(inputs))
    for stage in stages:
        cur = F.col(tmp)
        df = df.withColumn(tmp, _pack(stage(lambda name, cur=cur: cur.getField(name))))
    for out_name, field in outputs.items():
        df = df.withColumn(out_name, F.col(tmp).getField(field))
    return df.drop(tmp)


def _struct_stage(stage: Stage) -> Callable[[Column], Column]:
    def apply(v: Column) -> Column:
        return _pack(stage(v.getField))
    return apply


def _run_on_array(arr: Column, stages: list[Stage], inputs: Callable[[Column], dict],
                  outputs: dict) -> Column:
    cur = F.transform(arr, lambda v: _pack(inputs(v)))
    for stage in stages:
        cur = F.transform(cur, _struct_stage(stage))
    return F.transform(cur, lambda v: _pack({k: v.getField(f) for k, f in outputs.items()}))


def with_osgb(df: DataFrame, lon: str | Column, lat: str | Column,
              easting: str = "easting", northing: str = "northing") -> DataFrame:
    """Add national-grid ``easting``/``northing`` (metres) for WGS84 lon/lat columns."""
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return _run_on_columns(df, _FORWARD, {"lon": lon_c.cast("double"), "lat": lat_c.cast("double")},
                           {easting: "e", northing: "n"})


def with_wgs84(df: DataFrame, easting: str | Column, northing: str | Column,
               lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add WGS84 ``lon``/``lat`` for national-grid easting/northing columns."""
    e_c = F.col(easting) if isinstance(easting, str) else easting
    n_c = F.col(northing) if isinstance(northing, str) else northing
    return _run_on_columns(df, _INVERSE, {"e": e_c.cast("double"), "n": n_c.cast("double")},
                           {lon: "lon", lat: "lat"})


def osgb_array(points: Column) -> Column:
    """``array<struct<lon,lat>>`` -> ``array<struct<x,y>>`` on the national grid."""
    return _run_on_array(points, _FORWARD, lambda v: {"lon": v["lon"], "lat": v["lat"]},
                         {"x": "e", "y": "n"})


def wgs84_array(points: Column) -> Column:
    """``array<struct<x,y>>`` on the national grid -> ``array<struct<lon,lat>>``."""
    return _run_on_array(points, _INVERSE, lambda v: {"e": v["x"], "n": v["y"]},
                         {"lon": "lon", "lat": "lat"})


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column,
                           x2: Column, y2: Column) -> Column:
    """Planar distance from a point to a segment, ends included.

    A zero-length segment degrades to the distance to its single point.
    """
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - x1) * dx + (py - y1) * dy) / len2).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    qx = x1 + t * dx
    qy = y1 + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
