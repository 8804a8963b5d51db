"""DuckDB reference queries for each stream's expected output after all input is processed."""

from airledger.plans.duckdb_sql import COMMON_CTES

RUNNING_SHEET_TOTALS = f"""{COMMON_CTES}
SELECT formatted_serial_number, min(leg_date) AS flight_date,
       round_even(min(start_hobbs) * 1000, 0) / 1000 AS hobbs_start,
       round_even(max(end_hobbs) * 1000, 0) / 1000 AS hobbs_end,
       round_even(coalesce(sum(leg_hours), 0) * 1000, 0) / 1000 AS total_flight_hours_decimal,
       coalesce(sum(landings), 0)::BIGINT AS total_legs
FROM legs WHERE formatted_serial_number IS NOT NULL GROUP BY ALL
"""

HOURLY_DEPARTURES = """
SELECT from_code, date_trunc('hour', leg_date + to_seconds(take_off_utc)) AS hour_start,
       count(*) AS departures,
       (coalesce(sum(adult), 0) + coalesce(sum(child), 0) + coalesce(sum(infant), 0))::BIGINT
           AS passengers
FROM raw_flight_log WHERE from_code IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL
"""

AIRCRAFT_STATUS = f"""{COMMON_CTES}
SELECT ac, leg_date, take_off_utc, end_hobbs, to_code, fuel_return,
       count(*) OVER (PARTITION BY ac) AS legs_seen
FROM legs WHERE ac IS NOT NULL AND take_off_utc IS NOT NULL AND leg_date <= DATE '2025-03-20'
QUALIFY 1 = row_number() OVER (
    PARTITION BY ac
    ORDER BY leg_date DESC, take_off_utc DESC, end_hobbs DESC NULLS LAST, to_code DESC NULLS LAST,
             fuel_return DESC NULLS LAST)
"""

UNIQUE_LEGS = f"""{COMMON_CTES}
SELECT log_year, ac, fl_serial, leg_date, take_off_utc, from_code, to_code, leg_hours
FROM (SELECT DISTINCT * FROM legs)
"""

# IDs are excluded because they depend on arrival order.
STREAMED_ENTRIES = f"""{COMMON_CTES}
SELECT formatted_serial_number, flight_date, take_off_utc, aircraft_id, flight_type_id, pilot_id,
       copilot_id, departure_id, arrival_id, notes
FROM possible_entries ANTI JOIN loaded_keys USING (formatted_serial_number)
"""

FIRST_DEPARTURES = f"""{COMMON_CTES}
SELECT pilot, duty_date, schedule_id, etd_lt AS first_etd_lt, base, 2 AS status
FROM ranked_departures WHERE departure_rank = 1
"""

DUTY_PERIODS = f"""{COMMON_CTES},
take_offs AS (
    SELECT crew_id, departs, flight_hours_decimal AS flown,
           epoch(departs - lag(departs) OVER (PARTITION BY crew_id ORDER BY departs)) AS rest
    FROM (SELECT *, flight_date + to_seconds(take_off_utc) AS departs FROM crew_entries)
    WHERE departs IS NOT NULL)
SELECT crew_id, min(departs) AS first_take_off, max(departs) AS last_take_off, count(*) AS entries,
       coalesce(sum(flown), 0) AS flight_hours
FROM (SELECT *, count(*) FILTER (rest > 28800) OVER (PARTITION BY crew_id ORDER BY departs) AS duty
      FROM take_offs)
GROUP BY crew_id, duty
"""

SCHEDULE_MATCHES = """
SELECT id,
       CASE WHEN s.id IS NULL THEN 'entry_only' WHEN e.id IS NULL THEN 'schedule_only'
            WHEN flight_date IS NOT DISTINCT FROM flight_date_lt
                AND coalesce(take_off_utc, 0) = etd_utc
                AND e.aircraft_id IS NOT DISTINCT FROM s.aircraft_id
                AND e.pilot_id IS NOT DISTINCT FROM s.pilot_id THEN 'agrees'
            ELSE 'differs' END AS outcome,
       if(e.id IS NULL, flight_date_lt, flight_date) AS flight_date
FROM logbook_entry e FULL JOIN flight_schedule s USING (id)
"""
