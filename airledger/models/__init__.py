"""Models for logbook data, with training and inference run as distributed jobs."""

from airledger.models.aircraft import cluster_aircraft_usage, fit_fuel_burn
from airledger.models.departures import forecast_airport_departures
from airledger.models.flight_type import predict_flight_type
from airledger.models.leg_hours import predict_leg_hours
from airledger.models.suspicious_legs import score_suspicious_legs

__all__ = [
    "cluster_aircraft_usage",
    "fit_fuel_burn",
    "forecast_airport_departures",
    "predict_flight_type",
    "predict_leg_hours",
    "score_suspicious_legs",
]
