"""DuckDB SQL reference queries that define the expected output of each report."""

from airledger.plans.duckdb_sql import COMMON_CTES

SHEET_STATUS = """
SELECT s.formatted_serial_number, count(DISTINCT s.id) AS sheets,
       count(DISTINCT s.id) FILTER (s.is_verified = 1) AS verified_sheets, count(e.id) AS entries,
       coalesce(sum(if(isnan(flight_hours_decimal), NULL, flight_hours_decimal)), 0) AS entry_hours,
       count(*) FILTER (is_locked = 1) AS locked_entries, count(f.id) AS scheduled_entries,
       count(etd_lt) AS timed_entries,
       count(*) FILTER (
           e.id IN (SELECT schedule_id FROM entry_x_schedule WHERE log_entry_id = schedule_id))
           AS linked_entries
FROM logbook_sheet s
LEFT JOIN logbook_entry e ON e.logsheet_id = s.id LEFT JOIN flight_schedule f ON f.id = e.id
WHERE s.formatted_serial_number IS NOT NULL GROUP BY s.formatted_serial_number
"""

LOCAL_CALENDAR_TIMES = f"""{COMMON_CTES},
moments AS (
    SELECT e.id, ((land_utc - take_off_utc) % 86400 + 86400) % 86400 AS airborne_seconds,
           flight_date + to_seconds(take_off_utc + d.shift) AS departs,
           flight_date + to_seconds(take_off_utc + airborne_seconds + a.shift) AS arrives
    FROM logbook_entry e
    LEFT JOIN zones d ON d.id = departure_id LEFT JOIN zones a ON a.id = arrival_id)
SELECT id, airborne_seconds, departs::DATE AS dep_date, epoch(departs::TIME)::BIGINT AS dep_seconds,
       arrives::DATE AS arr_date, epoch(arrives::TIME)::BIGINT AS arr_seconds
FROM moments
"""

ROLLING_HOURS = f"""{COMMON_CTES},
flying_days AS (
    SELECT crew_id, flight_date, coalesce(sum(flight_hours_decimal), 0) AS day_hours
    FROM crew_entries GROUP BY ALL)
SELECT crew_id, a.flight_date, a.day_hours,
       sum(b.day_hours) FILTER (a.flight_date - b.flight_date < 7) AS hours_7d,
       sum(b.day_hours) AS hours_28d
FROM flying_days a JOIN flying_days b USING (crew_id)
WHERE a.flight_date - b.flight_date BETWEEN 0 AND 27 GROUP BY ALL
"""

DUTY_STREAKS = f"""{COMMON_CTES},
duty_days AS (
    SELECT crew_id, flight_date_lt AS duty_date, count(*) AS flights,
           duty_date - lag(flight_date_lt) OVER (PARTITION BY crew_id ORDER BY flight_date_lt) - 1
               AS free_days
    FROM crew_schedules WHERE flight_date_lt IS NOT NULL GROUP BY crew_id, flight_date_lt)
SELECT crew_id, min(duty_date) AS first_date, max(duty_date) AS last_date, count(*) AS duty_days,
       sum(flights)::BIGINT AS flights, nullif(max(free_days), 0) AS rest_days_before
FROM (SELECT *, count(nullif(free_days, 0)) OVER (PARTITION BY crew_id ORDER BY duty_date) AS run
      FROM duty_days)
GROUP BY crew_id, run
"""

LOGBOOK_TOTALS = f"""{COMMON_CTES},
seats AS (
    SELECT pilot_id AS crew_id, true AS commands, * FROM noted_legs
    UNION ALL SELECT copilot_id, false, * FROM noted_legs
    WHERE copilot_id IS DISTINCT FROM pilot_id)
SELECT crew_id, coalesce(sum(leg_hours) FILTER (commands), 0) AS pic_hours,
       coalesce(sum(leg_hours) FILTER (NOT commands), 0) AS sic_hours, count(*) AS legs,
       count(DISTINCT ac) AS aircraft, max(leg_date) AS last_date,
       coalesce(sum(landings) FILTER (commands AND leg_date >= DATE '2024-12-12'), 0)::BIGINT
           AS landings_90d
FROM seats WHERE crew_id IS NOT NULL AND leg_date < DATE '2025-03-12' GROUP BY crew_id
"""

MONTHLY_UTILIZATION = f"""{COMMON_CTES}
SELECT *, sum(flight_hours) OVER (PARTITION BY ac ORDER BY month_start) AS hours_to_date
FROM (SELECT ac, date_trunc('month', leg_date)::DATE AS month_start, count(*) AS legs,
             count(DISTINCT leg_date) AS flying_days, coalesce(sum(leg_hours), 0) AS flight_hours,
             coalesce(sum(landings), 0)::BIGINT AS landings,
             sum(coalesce(eng1_cycle, 0)::BIGINT + coalesce(eng2_cycle, 0))::BIGINT
                 AS engine_cycles,
             coalesce(sum(fuel_depart - fuel_return), 0) AS fuel_used
      FROM settled WHERE ac IS NOT NULL GROUP BY ALL)
"""

DAILY_POSITIONS = """
WITH calendar AS (
    SELECT aircraft_id,
           unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE
               AS status_date
    FROM logbook_entry GROUP BY aircraft_id),
placed AS (
    SELECT *, row_number() OVER (ORDER BY flight_date, take_off_utc NULLS FIRST, id) AS place
    FROM logbook_entry)
SELECT aircraft_id, status_date, count(*) FILTER (flight_date = status_date) AS entries,
       arg_max(arrival_id, place) AS airport_id,
       arg_max(if(isnan(hobbs_after), NULL, hobbs_after), place) AS hobbs,
       status_date - max(flight_date) AS idle_days
FROM calendar JOIN placed USING (aircraft_id)
WHERE flight_date <= status_date GROUP BY aircraft_id, status_date
"""

TOP_ROUTES = f"""{COMMON_CTES}
SELECT customer,
       row_number() OVER (
           PARTITION BY customer ORDER BY count(*) DESC, departure_id, arrival_id)::INT
           AS route_rank,
       departure_id, arrival_id, count(*) AS legs,
       count(*) / sum(count(*)) OVER (PARTITION BY customer) AS share
FROM noted_legs WHERE customer IS NOT NULL AND departure_id IS NOT NULL AND arrival_id IS NOT NULL
GROUP BY customer, departure_id, arrival_id QUALIFY route_rank <= 3
"""

HOURS_LEDGER = f"""{COMMON_CTES}
SELECT customer, leg_date, take_off_utc, ac, fl_serial, coalesce(leg_hours, 0) AS leg_hours,
       count(*) OVER so_far AS legs_to_date,
       coalesce(sum(leg_hours) OVER so_far, 0) AS hours_to_date
FROM settled WHERE customer IS NOT NULL
WINDOW so_far AS (PARTITION BY customer ORDER BY leg_date, take_off_utc NULLS FIRST)
"""

TRAFFIC_TOTALS = f"""{COMMON_CTES}
SELECT CASE grouping(area, base) WHEN 0 THEN 'base' WHEN 1 THEN 'area' ELSE 'all' END AS grain,
       area, base, count(*) AS legs, coalesce(sum(leg_hours), 0) AS flight_hours,
       (coalesce(sum(adult), 0) + coalesce(sum(child), 0) + coalesce(sum(infant), 0))::BIGINT
           AS passengers,
       coalesce(sum(kg), 0) AS cargo_kg
FROM noted_legs LEFT JOIN flight_airport ON id = departure_id
WHERE leg_date < DATE '2025-03-12' GROUP BY ROLLUP (area, base)
"""

PEAK_HOURS = f"""{COMMON_CTES},
spans AS (
    SELECT departure_id AS airport_id, departs, count(*) OVER (
               PARTITION BY departure_id ORDER BY departs
               RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS held
    FROM (SELECT *, leg_date + to_seconds(take_off_utc) AS departs FROM noted_legs)
    WHERE departure_id IS NOT NULL AND departs IS NOT NULL)
SELECT airport_id, count(*) AS departures, max(held) AS peak_departures,
       first(departs ORDER BY held DESC, departs) AS peak_start
FROM spans GROUP BY airport_id
"""

TURNAROUND_TIMES = """
WITH flights AS (
    SELECT *, (flight_date - DATE '1970-01-01') * 86400 + take_off_utc AS departs,
           departs + ((land_utc - take_off_utc) % 86400 + 86400) % 86400 AS arrives
    FROM logbook_entry WHERE aircraft_id IS NOT NULL AND departs IS NOT NULL),
stays AS (
    SELECT departure_id AS airport_id, departs - lag(arrives) OVER flown AS ground FROM flights
    WINDOW flown AS (PARTITION BY aircraft_id ORDER BY departs, id)
    QUALIFY departure_id = lag(arrival_id) OVER flown AND ground BETWEEN 1 AND 21600)
SELECT airport_id, count(*) AS turnarounds, avg(ground) AS mean_seconds,
       median(ground)::DOUBLE AS median_seconds
FROM stays GROUP BY airport_id
"""
