"""Structured Streaming jobs that update tables as files arrive, without dropping late data."""

from airledger.streaming.crew import stream_crew_duty_periods, stream_duty_roster
from airledger.streaming.legs import stream_dedupe_legs, stream_entry_load
from airledger.streaming.matching import stream_entry_schedule_match
from airledger.streaming.totals import (
    stream_aircraft_status,
    stream_airport_departures,
    stream_sheet_totals,
)

__all__ = [
    "stream_aircraft_status",
    "stream_airport_departures",
    "stream_crew_duty_periods",
    "stream_dedupe_legs",
    "stream_duty_roster",
    "stream_entry_load",
    "stream_entry_schedule_match",
    "stream_sheet_totals",
]
