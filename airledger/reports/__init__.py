"""Read-only reports on crew, fleet, customers, airports and load status."""

from airledger.reports.airports import (
    airport_peak_hour,
    airport_turnaround_times,
    traffic_by_area_and_base,
)
from airledger.reports.crew import (
    crew_duty_streaks,
    crew_rolling_hours,
    pilot_logbook_totals,
)
from airledger.reports.customers import customer_hours_ledger, top_routes_per_customer
from airledger.reports.fleet import aircraft_monthly_utilization, fleet_daily_position
from airledger.reports.load_status import sheet_load_status
from airledger.reports.local_times import local_calendar_times
from airledger.reports.network import airport_importance, quickest_routes_from_hub

__all__ = [
    "aircraft_monthly_utilization",
    "airport_importance",
    "airport_peak_hour",
    "airport_turnaround_times",
    "crew_duty_streaks",
    "crew_rolling_hours",
    "customer_hours_ledger",
    "fleet_daily_position",
    "local_calendar_times",
    "pilot_logbook_totals",
    "quickest_routes_from_hub",
    "sheet_load_status",
    "top_routes_per_customer",
    "traffic_by_area_and_base",
]
