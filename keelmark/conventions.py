"""Market conventions and default voyage assumptions shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

# Futures month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"

# Converts gas prices quoted per MWh to per MMBtu, the unit used for netbacks.
MMBTU_PER_MWH = 3.412142

# Supported year range for trade dates and contract symbols in downloaded files.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Each market has a download folder of the same name.
LNG, FREIGHT, FX = "lng", "freight", "fx"
MARKETS = (LNG, FREIGHT, FX)

FILE_SUFFIX = ".csv"
FX_FILE_NAME = "eurusd_daily.csv"
FX_SYMBOL = "EURUSD"


class MarketClose(NamedTuple):
    """A daily local closing time: ``minute`` minutes past midnight in the IANA time zone ``zone``."""

    zone: str
    minute: int


MARKET_CLOSES = {
    "singapore": MarketClose("Asia/Singapore", 16 * 60 + 30),
    "amsterdam": MarketClose("Europe/Amsterdam", 17 * 60),
    "new_york": MarketClose("America/New_York", 17 * 60),
}

# A row dated D may only use data published by D's as-of timestamp, the last market close of the day.
AS_OF_CLOSE = MARKET_CLOSES["new_york"]


@dataclass(frozen=True)
class Assumptions:
    """Voyage parameters shared by all routes in a pricing run."""

    cargo_mmbtu: float = 3_500_000.0  # energy loaded
    boil_off_per_day: float = (
        0.0015  # fraction of the remaining cargo that evaporates each laden day
    )
    round_trip: float = (
        2.0  # days of hire per laden day; 1 treats hire rates as one-way
    )
    port_days: float = 2.0  # additional days of hire
    port_cost_usd: float = 200_000.0  # total for both ports
    canal_factor: float = 1.0  # multiplies each route's toll
    regas_factor: float = 1.0  # multiplies each route's terminal fee
    detour_days: int = 0  # extra laden days for routes that pay a toll
    load_day: int = 15  # day of the loading month on which the ship sails
    tolerance_days: int = (
        5  # maximum calendar days for which a price may be forward-filled
    )

    def __post_init__(self) -> None:
        if not self.cargo_mmbtu > 0:
            raise ValueError(f"cargo_mmbtu must be above zero, not {self.cargo_mmbtu}")


DEFAULT_ASSUMPTIONS = Assumptions()

# The four benchmarks: product, folder, unit, settle zone, settle minute, cutoff months, cutoff days.
BENCHMARK_PRODUCTS = (
    ("JKM", LNG, "USD/MMBtu", "Asia/Singapore", 16 * 60 + 30, -1, 21),
    ("TTF", LNG, "EUR/MWh", "Europe/Amsterdam", 17 * 60, 0, 0),
    ("BLNG2", FREIGHT, "USD/day", "Europe/London", 16 * 60, 1, 6),
    ("BLNG3", FREIGHT, "USD/day", "Europe/London", 16 * 60, 1, 6),
)

# The two benchmark routes: route, destination product, freight product, laden days, canal toll,
# terminal fee, needs FX, origin, basin.
TOKYO_ROUTE = "us_gulf_to_tokyo"
ROTTERDAM_ROUTE = "us_gulf_to_rotterdam"
BENCHMARK_ROUTES = (
    (TOKYO_ROUTE, "JKM", "BLNG3", 20, 1_000_000.0, 0.0, False, "us_gulf", "Asia"),
    (ROTTERDAM_ROUTE, "TTF", "BLNG2", 10, 0.0, 0.50, True, "us_gulf", "Europe"),
)
