"""Geographic column functions: great-circle distance, regions, nearest place, grid cells and hubs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.profile import Box, Place, Profile


def flag(predicate: Column) -> Column:
    """1 when the predicate is true, else 0 (a NULL predicate gives 0)."""
    return F.when(predicate, 1).otherwise(0)


def great_circle_km(lat1: Column, lon1: Column, lat2, lon2, radius_km: float = 6371.0) -> Column:
    """Haversine distance on a sphere: 2R asin(sqrt(a)); exactly 0 for identical points, never NaN from rounding."""
    lat2 = lat2 if isinstance(lat2, Column) else F.lit(float(lat2))
    lon2 = lon2 if isinstance(lon2, Column) else F.lit(float(lon2))
    half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    a = half_dlat * half_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_dlon * half_dlon
    # Rounding can lift ``a`` above 1, where asin gives NaN: opposite points. A branch on ``a`` would double its code.
    return F.lit(2.0 * radius_km) * F.nanvl(F.asin(F.sqrt(a)), F.lit(math.pi / 2))


def in_box(lat: Column, lon: Column, box: Box) -> Column:
    """Inclusive rectangle test; NULL coordinates give NULL (a filter drops them)."""
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def distance_column(prefix: str, place: Place) -> str:
    return f"{prefix}{place.name}_km"


def centre_distance_columns(lat: Column, lon: Column, profile: Profile) -> dict[str, Column]:
    return {
        distance_column("distance_from_", c): great_circle_km(lat, lon, c.lat, c.lon, profile.earth_radius_km)
        for c in profile.centres
    }


def hub_distance_columns(lat: Column, lon: Column, profile: Profile) -> dict[str, Column]:
    return {
        distance_column("distance_to_", h): great_circle_km(lat, lon, h.lat, h.lon, profile.earth_radius_km)
        for h in profile.hubs
    }


def nearest_centre_name(distances: list[Column], profile: Profile) -> Column:
    """Title-cased name of the nearest centre; ties go to the earlier centre; a NULL distance gives the fallback."""
    unknown = F.exists(F.array(*distances), lambda d: d.isNull() | F.isnan(d))
    least = F.least(*distances)
    name = F.when(unknown, F.lit(profile.nearest_fallback))
    for d, c in zip(distances, profile.centres):
        name = name.when(d == least, F.lit(c.title))
    return name


def area_type(distance_from_first_centre: Column, profile: Profile) -> Column:
    expr = None
    for bound, label in profile.rings:
        cond = distance_from_first_centre <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(profile.outer_area)


def grid_snap(x: Column, cells_per_degree: int = 100) -> Column:
    """Centre of the nearest grid line: round(x * n) / n, half away from zero on the product."""
    return F.round(x * cells_per_degree) / cells_per_degree


def grid_cell_id(lat_grid: Column, lon_grid: Column) -> Column:
    """Text id of a cell: both coordinates in shortest round-trip decimal, joined by an underscore."""
    return F.concat(lat_grid.cast("string"), F.lit("_"), lon_grid.cast("string"))
