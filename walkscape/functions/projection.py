"""Transverse Mercator projection as Spark column expressions.

Implements the Krüger series to sixth order in the third flattening (Karney,
"Transverse Mercator with an accuracy of a few nanometers", 2011), which is
accurate to well under a millimetre within a few thousand kilometres of the
central meridian.  The default parameters are those of the Portuguese grid
EPSG:3763 (ETRS89 / PT-TM06): GRS80 ellipsoid, origin 39.668258333° N,
8.133108333° W, scale 1, no false easting or northing.  Degrees are taken as
ETRS89; no datum shift is applied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    a: float = 6378137.0
    inv_f: float = 298.257222101
    lat0: float = 39.668258333
    lon0: float = -8.133108333
    k0: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(f * (2.0 - f))

    @property
    def rectifying_radius(self) -> float:
        n = self.n
        return self.a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0 + n**6 / 256.0)

    @property
    def alpha(self) -> list[float]:
        n = self.n
        return [
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288 + 7891 * n**6 / 37800,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630 - 1983433 * n**6 / 1935360,
            61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
            49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
            34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
            212378941 * n**6 / 319334400,
        ]

    def origin_northing(self) -> float:
        """A·ξ at the origin latitude on the central meridian (pure Python)."""
        phi = math.radians(self.lat0)
        e = self.e
        t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
        xi_p = math.atan2(t, 1.0)
        xi = xi_p + sum(a * math.sin(2 * (j + 1) * xi_p) for j, a in enumerate(self.alpha))
        return self.rectifying_radius * xi


PT_TM06 = TransverseMercator()


def valid_coordinates(lon: Column, lat: Column) -> Column:
    """Both present, finite and within ±180 / ±90 degrees."""
    return (
        lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
        & (F.abs(lon) <= 180.0) & (F.abs(lat) <= 90.0)
    )


def project_columns(lon: Column, lat: Column, tm: TransverseMercator = PT_TM06) -> tuple[Column, Column]:
    """(easting, northing) in metres; both null when the coordinates are invalid."""
    lon = lon.cast("double")
    lat = lat.cast("double")
    ok = valid_coordinates(lon, lat)
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(tm.lon0))
    e = tm.e
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    cos_lam = F.cos(lam)
    xi_p = F.atan2(t, cos_lam)
    eta_p = F.asinh(F.sin(lam) / F.sqrt(t * t + cos_lam * cos_lam))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(tm.alpha, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    big_a = tm.rectifying_radius
    x = F.lit(tm.false_easting) + F.lit(tm.k0 * big_a) * eta
    y = F.lit(tm.false_northing) + F.lit(tm.k0) * (F.lit(big_a) * xi - F.lit(tm.origin_northing()))
    return F.when(ok, x), F.when(ok, y)


def add_projection(df, lon: str | Column, lat: str | Column, x: str = "x", y: str = "y",
                   tm: TransverseMercator = PT_TM06):
    """``df`` plus easting ``x`` and northing ``y`` columns (null for invalid coordinates).

    The conformal coordinates are computed in a first projection and the
    series in a second, which keeps each generated-code unit small; Catalyst
    does not merge them because the intermediate terms are used many times.
    """
    lon_c = (F.col(lon) if isinstance(lon, str) else lon).cast("double")
    lat_c = (F.col(lat) if isinstance(lat, str) else lat).cast("double")
    e = tm.e
    phi = F.radians(lat_c)
    lam = F.radians(lon_c - F.lit(tm.lon0))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    staged = df.withColumns({
        "_tm_ok": valid_coordinates(lon_c, lat_c),
        "_tm_t": t,
        "_tm_cl": F.cos(lam),
        "_tm_sl": F.sin(lam),
    }).withColumns({
        "_tm_xi": F.atan2(F.col("_tm_t"), F.col("_tm_cl")),
        "_tm_eta": F.asinh(F.col("_tm_sl") / F.sqrt(F.col("_tm_t") ** 2 + F.col("_tm_cl") ** 2)),
    })
    xi = F.col("_tm_xi")
    eta = F.col("_tm_eta")
    for j, a in enumerate(tm.alpha, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * F.col("_tm_xi")) * F.cosh(F.lit(2.0 * j) * F.col("_tm_eta"))
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * F.col("_tm_xi")) * F.sinh(F.lit(2.0 * j) * F.col("_tm_eta"))
    big_a = tm.rectifying_radius
    x_val = F.lit(tm.false_easting) + F.lit(tm.k0 * big_a) * eta
    y_val = F.lit(tm.false_northing) + F.lit(tm.k0) * (F.lit(big_a) * xi - F.lit(tm.origin_northing()))
    out = staged.withColumns({x: F.when(F.col("_tm_ok"), x_val), y: F.when(F.col("_tm_ok"), y_val)})
    return out.drop("_tm_ok", "_tm_t", "_tm_cl", "_tm_sl", "_tm_xi", "_tm_eta")
