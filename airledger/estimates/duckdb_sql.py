"""DuckDB reference queries that compute the exact values used to validate the estimates."""

from airledger.plans.duckdb_sql import COMMON_CTES

EXACT_FLEET_AND_CREW = """
SELECT from_code, period, count(*) AS legs, count(DISTINCT ac) AS aircraft,
       list_unique(list(pic) || list(sic))::BIGINT AS crew_names
FROM (SELECT *, unnest([strftime(leg_date, '%Y-%m'), 'all']) AS period FROM raw_flight_log)
WHERE from_code IS NOT NULL AND leg_date IS NOT NULL GROUP BY ALL
"""

SORTED_ROUTE_TIMES = """
SELECT from_code, to_code, list(leg_hours ORDER BY leg_hours) AS times FROM raw_flight_log
WHERE from_code IS NOT NULL AND to_code IS NOT NULL AND isfinite(leg_hours) AND leg_hours > 0
GROUP BY ALL
"""

FREQUENT_ROUTES = """
SELECT from_code, to_code, count(*) AS legs FROM raw_flight_log
WHERE from_code IS NOT NULL AND to_code IS NOT NULL
GROUP BY from_code, to_code QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
"""

EXACT_KEY_MEMBERSHIP = f"""{COMMON_CTES}
SELECT formatted_serial_number, count(*) AS legs,
       formatted_serial_number IN (FROM loaded_keys) AS loaded
FROM settled WHERE formatted_serial_number IS NOT NULL GROUP BY formatted_serial_number
"""
