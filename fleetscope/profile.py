"""Configuration of one fleet deployment: local time, regions, named places and thresholds.

Every operator reads its constants from a :class:`Profile`, so the same code serves another city by passing a
different profile. The defaults describe the Bangkok taxi fleet the library was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude rectangle."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class Place:
    """A named point; ``radius_km`` is the catchment used by hub rules (0 for plain centres)."""

    name: str
    lat: float
    lon: float
    radius_km: float = 0.0

    @property
    def title(self) -> str:
        return " ".join(part.capitalize() for part in self.name.split("_"))


# Province centres of the metropolitan region, in tie-break order (lat, lon).
DEFAULT_CENTRES = (
    Place("bangkok", 13.7563, 100.5018),
    Place("nakhon_pathom", 13.8199, 100.0622),
    Place("pathum_thani", 14.0208, 100.5250),
    Place("nonthaburi", 13.8621, 100.5144),
    Place("samut_prakan", 13.5990, 100.5998),
    Place("samut_sakhon", 13.5475, 100.2744),
)

# Tourist and airport hubs (lat, lon) with their "near" radius in km.
DEFAULT_HUBS = (
    Place("bkk_airport", 13.6900, 100.7501, 5.0),
    Place("dmk_airport", 13.9138, 100.6015, 5.0),
    Place("grand_palace", 13.7500, 100.4917, 2.0),
    Place("chatuchak", 13.8037, 100.5516, 2.0),
)

# Rings around the first centre: (upper bound in km, label); beyond the last bound is AREA_OUTER.
DEFAULT_RINGS = (
    (5.0, "bangkok_center_core"),
    (15.0, "bangkok_inner_ring"),
    (30.0, "bangkok_outer_belt"),
)


@dataclass(frozen=True)
class Profile:
    """Everything the pipeline needs to know about a deployment.

    ``bucket_seconds`` is the time slice used to split a vehicle's trajectory across tasks: window functions run per
    (vehicle, slice) and the boundary between consecutive slices is stitched with a small summary table. It must divide
    a day so that a slice never straddles local midnight. A vehicle id holding more than ``hot_share`` of all rows
    (an id shared by many devices) is sliced by ``hot_bucket_seconds`` instead, so its windows spread over many more
    tasks while ordinary vehicles keep small boundary tables.
    """

    utc_offset_hours: int = 7
    min_date: str = "2021-01-01"
    country_box: Box = Box(5.6, 20.5, 97.3, 105.6)
    metro_box: Box = Box(13.4, 14.2, 100.0, 100.9)
    centres: tuple[Place, ...] = DEFAULT_CENTRES
    hubs: tuple[Place, ...] = DEFAULT_HUBS
    airports: tuple[str, ...] = ("bkk_airport", "dmk_airport")
    rings: tuple[tuple[float, str], ...] = DEFAULT_RINGS
    outer_area: str = "bmr_suburban_area"
    nearest_fallback: str = "Outside BMR/Edge Case"
    earth_radius_km: float = 6371.0
    speed_max_kmh: float = 150.0
    moving_above_kmh: float = 3.0
    long_stop_seconds: int = 300
    cadence_engine_on_min: float = 1.0
    cadence_engine_off_min: float = 3.0
    cadence_tolerance_min: float = 2.0
    speed_tolerance_kmh: float = 20.0
    airport_fare_radius_km: float = 1.0
    cells_per_degree: int = 100
    bucket_seconds: int = 3600
    hot_share: float = 0.01
    hot_bucket_seconds: int = 300
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        for size in (self.bucket_seconds, self.hot_bucket_seconds):
            if size <= 0 or 86400 % size:
                raise ValueError("slice sizes must be positive divisors of 86400")
        if not 0 < self.hot_share <= 1:
            raise ValueError("hot_share must be in (0, 1]")

    @property
    def offset_seconds(self) -> int:
        return self.utc_offset_hours * 3600

    def hub(self, name: str) -> Place:
        for place in self.hubs:
            if place.name == name:
                return place
        raise KeyError(name)


DEFAULT_PROFILE = Profile()
