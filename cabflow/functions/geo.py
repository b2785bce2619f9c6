"""Great-circle distance and Universal Transverse Mercator projection as
Column expressions (no Python UDF, so they stay in generated code)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for great-circle lengths, in metres.
EARTH_RADIUS_M = 6_371_009.0

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6_378_137.0
WGS84_F = 1.0 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500_000.0
UTM_FALSE_NORTHING_SOUTH = 10_000_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def _kruger_coefficients(n: float) -> list[float]:
    """Series coefficients alpha_1..alpha_6 of the forward transverse
    Mercator projection in the third flattening ``n`` (Krueger's series as
    extended to sixth order by Karney, 2011)."""
    n2, n3, n4, n5, n6 = n ** 2, n ** 3, n ** 4, n ** 5, n ** 6
    return [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]


def utm_zone(mean_lon: Column) -> Column:
    """UTM zone number of a longitude in degrees."""
    return (F.floor((mean_lon + 180.0) / 6.0) + 1).cast("int")


def utm_projection(lat: Column, lon: Column, zone: Column, north: Column) -> tuple[Column, Column]:
    """(easting, northing) in metres of a WGS84 point in a given UTM zone.

    Points outside the zone's 6-degree band are projected in that zone too;
    the series stays accurate well below a millimetre over that range.
    """
    a, f = WGS84_A, WGS84_F
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)
    e = 2 * math.sqrt(n) / (1 + n)
    alphas = _kruger_coefficients(n)

    lon0 = zone.cast("double") * 6.0 - 183.0
    phi = F.radians(lat)
    lam = F.radians(lon - lon0)
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    east_sum, north_sum = eta, xi
    for j, alpha in enumerate(alphas, start=1):
        east_sum = east_sum + F.lit(alpha) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        north_sum = north_sum + F.lit(alpha) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
    k = UTM_K0 * big_a
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(k) * east_sum
    northing = (F.when(north, F.lit(0.0)).otherwise(F.lit(UTM_FALSE_NORTHING_SOUTH))
                + F.lit(k) * north_sum)
    return easting, northing
