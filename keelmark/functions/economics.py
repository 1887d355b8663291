"""Voyage cost and netback expressions. Prices and costs are in USD per loaded MMBtu.

The builders read voyage parameters from columns named as in ``routes`` and ``Assumptions``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelmark.conventions import MMBTU_PER_MWH

# Costs are always summed in this order so that a stored netback can be reproduced bit for bit.
_COST_EXPRESSIONS = {
    "freight_cost_usd_mmbtu": "freight_rate_usd_day * hire_days / cargo_mmbtu",
    "boiloff_cost_usd_mmbtu": "dest_price_usd_mmbtu * (1 - delivered)",
    "canal_cost_usd_mmbtu": "canal_usd * canal_factor / cargo_mmbtu",
    "port_cost_usd_mmbtu": "port_cost_usd / cargo_mmbtu",
    "regas_cost_usd_mmbtu": "regas_usd_mmbtu * regas_factor * delivered",
}
COST_COLUMNS = tuple(_COST_EXPRESSIONS)


def delivered_share(laden_days: str) -> Column:
    """Return the fraction of the loaded energy delivered after boil-off."""
    return expr(f"pow(1 - boil_off_per_day, {laden_days})")


def hire_days(laden_days: str) -> Column:
    """Return the total days of hire: laden leg, ballast leg and time in port."""
    return expr(f"({laden_days}) * round_trip + port_days")


def usd_per_mmbtu(settle: str, eurusd: str) -> Column:
    """Return the destination price in USD/MMBtu, converting from EUR/MWh if the route requires it."""
    return expr(f"IF(needs_fx, ({settle}) * ({eurusd}) / {MMBTU_PER_MWH}D, {settle})")


def voyage_costs() -> dict[str, Column]:
    """Build the ``COST_COLUMNS`` from a row's destination price, freight rate, ``delivered`` and ``hire_days``."""
    return {name: expr(expression) for name, expression in _COST_EXPRESSIONS.items()}


def netback() -> Column:
    """Return the destination price minus the five cost columns."""
    return expr(f"dest_price_usd_mmbtu - ({' + '.join(COST_COLUMNS)})")


def preferred_basin(arb: str) -> Column:
    """Return Asia if the arb is positive, otherwise Europe (including at exactly zero)."""
    return expr(f"IF({arb} > 0, 'Asia', 'Europe')")
