"""Approximate metrics with known error bounds, computed from sketches that merge across tasks."""

from airledger.estimates.loaded_keys import approx_loaded_key_screen
from airledger.estimates.traffic import (
    approx_distinct_fleet_and_crew,
    approx_frequent_routes,
    approx_route_time_quantiles,
)

__all__ = [
    "approx_distinct_fleet_and_crew",
    "approx_frequent_routes",
    "approx_loaded_key_screen",
    "approx_route_time_quantiles",
]
