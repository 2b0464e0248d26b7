"""Fixed parameters of the trip warehouse.

Every default that changes a result lives here, so a job run can be reproduced by naming the
values it overrides.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Half-open analysis window on the zone-less pickup time.
WINDOW_START = dt.datetime(2023, 1, 1)
WINDOW_END = dt.datetime(2026, 1, 1)

# Valid zone ids and trip distances (miles), both bounds inclusive.
ZONE_ID_MIN = 1
ZONE_ID_MAX = 265
MILES_MIN = 0.0
MILES_MAX = 200.0

# Zones that are airports, fixed by id whatever the lookup's names say.
AIRPORT_ZONE_IDS = (1, 132, 138)

# App licence codes and the operator each one decodes to; anything else is the fallback.
OPERATOR_BY_LICENCE = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}
FALLBACK_OPERATOR = "Other HVFHS"

# Labels of the two feeds in the shared staged shape.
TAXI_SERVICE_TYPE = "yellow"
TAXI_OPERATOR = "Yellow Taxi"
TAXI_CATEGORY = "Taxi"
APP_SERVICE_TYPE = "fhvhv"
APP_CATEGORY = "HVFHS"

# Every operator name staging can produce: the taxi label, the decoded app names, the fallback.
ALL_OPERATORS = (TAXI_OPERATOR, *OPERATOR_BY_LICENCE.values(), FALLBACK_OPERATOR)
APP_OPERATORS = ("Uber", "Lyft", "Juno", "Via", FALLBACK_OPERATOR)
SERVICE_CATEGORIES = (TAXI_CATEGORY, APP_CATEGORY)
LOAD_MODES = ("sample", "local")

# Opportunity score weights, in the order the terms are added.
SCORE_WEIGHTS = (
    ("activity", 0.35),
    ("growth", 0.30),
    ("fare", 0.20),
    ("airport", 0.15),
)

# Tolerance of the reconciliation checks, dashboard ranking size, export contract version.
CHECK_TOLERANCE = 1e-6
TOP_ZONES_K = 8
CONTRACT_VERSION = "1.0.0"

# Heat level floor of a weekday-hour cell.
HEATMAP_FLOOR = 0.03

# Largest side, in rows, that a join may broadcast when its size is bounded by construction.
BROADCAST_ROW_LIMIT = 2_000_000


@dataclass(frozen=True)
class Window:
    """Half-open pickup window [start, end) on zone-less wall-clock time."""

    start: dt.datetime = WINDOW_START
    end: dt.datetime = WINDOW_END

    def days(self) -> int:
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class BuildOptions:
    """Knobs of a warehouse build."""

    window: Window = field(default_factory=Window)
    exclude_tags: tuple[str, ...] = ()
