"""Incremental flight-logbook processing on Apache Spark.

Raw flight legs are aggregated into logbook sheets and enriched into entries, from which schedules
and a duty roster are derived. Audits, reports, models and streaming jobs use the same tables.
"""

from airledger.settings import RunSettings

__all__ = ["RunSettings"]
__version__ = "0.1.0"
