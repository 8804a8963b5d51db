"""DuckDB reference queries for the audits."""

from airledger.plans.duckdb_sql import COMMON_CTES
from airledger.schemas import RAW_LOG

UNKNOWN_AIRCRAFT = """
SELECT ac, count(*) AS legs, min(leg_date) AS first_date, max(leg_date) AS last_date
FROM raw_flight_log ANTI JOIN aircraft_detail ON ac = aircraft_registration
WHERE ac IS NOT NULL GROUP BY ac
"""

ORPHAN_ARRIVALS = """
SELECT id, formatted_serial_number, flight_date, arrival_id FROM logbook_entry
WHERE arrival_id IS NOT NULL AND arrival_id NOT IN (SELECT id FROM flight_airport)
"""

UNRESOLVED_AIRPORT_NOTES = f"""{COMMON_CTES}
SELECT DISTINCT notes FROM noted_legs ANTI JOIN loaded_keys USING (formatted_serial_number)
WHERE log_year = 2025 AND leg_date < DATE '2025-03-12' AND formatted_serial_number IS NOT NULL
  AND (departure_id IS NULL OR arrival_id IS NULL)
"""

LOOKUP_MISSES = f"""{COMMON_CTES},
misses (lookup, raw_value, leg_date) AS (
    SELECT 'aircraft', ac, leg_date FROM legs
    ANTI JOIN aircraft_detail ON ac = aircraft_registration AND dev_id IS NOT NULL
    UNION ALL SELECT 'customer', customer, leg_date FROM legs
    ANTI JOIN flight_customer c ON c.customer = legs.customer AND dev_id IS NOT NULL
    UNION ALL SELECT 'crew', pic, leg_date FROM noted_legs WHERE pilot_id IS NULL
    UNION ALL SELECT 'crew', sic, leg_date FROM noted_legs WHERE copilot_id IS NULL
    UNION ALL SELECT 'airport', from_code, leg_date FROM noted_legs WHERE departure_id IS NULL
    UNION ALL SELECT 'airport', to_code, leg_date FROM noted_legs WHERE arrival_id IS NULL)
SELECT lookup, raw_value, count(*) AS mentions, min(leg_date) AS first_date,
       max(leg_date) AS last_date
FROM misses WHERE raw_value IS NOT NULL GROUP BY ALL
"""

LOOKUP_CONFLICTS = """
WITH listed (lookup, lookup_value, id) AS (
    SELECT 'aircraft', aircraft_registration, dev_id FROM aircraft_detail
    UNION ALL SELECT 'customer', customer, dev_id FROM flight_customer
    UNION ALL SELECT 'crew', name, dev_id FROM pilot
    UNION ALL SELECT 'airport', icao_code, dev_id FROM airport
    UNION ALL SELECT 'airport', nullif(iata_code, icao_code), dev_id FROM airport
    UNION ALL SELECT 'sheet', formatted_serial_number, id FROM logbook_sheet)
SELECT lookup, lookup_value, count(*) AS listed_rows, count(DISTINCT id) AS distinct_ids,
       min(id) AS lowest_id, max(id) AS highest_id
FROM listed WHERE lookup_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

INVALID_IDS = """
WITH ids AS (
    SELECT id FROM logbook_entry UNION SELECT id FROM flight_schedule
    UNION SELECT unnest([log_entry_id, schedule_id]) FROM entry_x_schedule),
own AS (SELECT schedule_id AS id FROM entry_x_schedule WHERE log_entry_id = schedule_id),
crossed AS (
    SELECT unnest([log_entry_id, schedule_id]) AS id FROM entry_x_schedule
    WHERE log_entry_id <> schedule_id)
FROM (SELECT id, id IN (SELECT id FROM logbook_entry) AS has_entry,
             id IN (SELECT id FROM flight_schedule) AS has_schedule,
             (SELECT count(*) FROM own WHERE own.id = ids.id) AS own_links,
             (SELECT count(*) FROM crossed WHERE crossed.id = ids.id) AS cross_links
      FROM ids)
WHERE NOT (has_entry AND has_schedule AND own_links = 1 AND cross_links = 0)
"""

RECONCILED_SHEETS = """
SELECT s.id, total_flight_hours_decimal, total_legs, count(e.id) AS entries,
       coalesce(sum(if(isnan(flight_hours_decimal), NULL, flight_hours_decimal)), 0) AS entry_hours,
       coalesce(sum(legs), 0)::BIGINT AS entry_landings,
       CASE WHEN entries = 0 THEN 'no_entries'
            WHEN coalesce(isnan(total_flight_hours_decimal), true) OR total_legs IS NULL
                THEN 'no_totals'
            WHEN total_legs = entry_landings
                AND abs(total_flight_hours_decimal - entry_hours) < 0.005 THEN 'agrees'
            ELSE 'differs' END AS outcome
FROM logbook_sheet s LEFT JOIN logbook_entry e ON e.logsheet_id = s.id
GROUP BY s.id, total_flight_hours_decimal, total_legs
"""

ROSTER_CHANGES = f"""{COMMON_CTES},
planned AS (
    SELECT *, 1 AS present FROM flight_pilot_schedule
    WHERE pilot IS NOT NULL AND duty_date IS NOT NULL)
SELECT pilot, duty_date,
       CASE WHEN count(present) = 0 THEN 'added' WHEN n.status IS NULL THEN 'erased'
            WHEN bool_or(p.status IS DISTINCT FROM 2) THEN 'status'
            WHEN bool_or(p.base IS DISTINCT FROM n.base) THEN 'base' END AS change_kind,
       n.base AS new_base, count(present) AS stored_rows
FROM rebuilt_roster n FULL JOIN planned p USING (pilot, duty_date)
GROUP BY pilot, duty_date, n.base, n.status HAVING change_kind IS NOT NULL
"""

COLUMN_PROFILES = COMMON_CTES + "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS missing,
           count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank,
           count(DISTINCT {column}) AS distinct_values
    FROM legs
    """ for column in RAW_LOG.columns)

DUPLICATE_LEGS = f"""{COMMON_CTES}
SELECT log_year, ac, fl_serial, leg_date, take_off_utc, count(*) AS copies,
       count(DISTINCT legs) AS versions, min(leg_hours) AS least_hours,
       max(leg_hours) AS greatest_hours
FROM legs
WHERE formatted_serial_number IS NOT NULL AND leg_date IS NOT NULL AND take_off_utc IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

SHEETS_SPANNING_CUTOFF = f"""{COMMON_CTES}
SELECT formatted_serial_number, count(*) FILTER (leg_date < DATE '2025-03-12') AS settled_legs,
       count(*) FILTER (leg_date >= DATE '2025-03-12') AS waiting_legs,
       coalesce(sum(leg_hours) FILTER (leg_date >= DATE '2025-03-12'), 0) AS waiting_hours,
       min(leg_date) AS first_date, max(leg_date) AS last_date
FROM legs WHERE formatted_serial_number IS NOT NULL
GROUP BY ALL HAVING settled_legs > 0 AND waiting_legs > 0
"""

OUTLIER_LEGS = f"""{COMMON_CTES}
SELECT from_code, to_code, ac, fl_serial, leg_date, take_off_utc, leg_hours,
       list_sort(list(leg_hours) OVER route)[(count(*) OVER route + 1) // 2] AS median_hours,
       count(*) OVER route AS route_legs
FROM legs WHERE from_code IS NOT NULL AND to_code IS NOT NULL AND leg_hours IS NOT NULL
WINDOW route AS (PARTITION BY from_code, to_code)
QUALIFY route_legs >= 3 AND (leg_hours > 2 * median_hours OR leg_hours < median_hours / 2)
"""

MISSING_PAGES = """
WITH pages AS (
    SELECT DISTINCT ac, TRY_CAST(digits AS BIGINT) AS page
    FROM (SELECT ac, regexp_extract(fl_serial, '^[0-9]+') AS digits FROM raw_flight_log)
    WHERE ac IS NOT NULL AND length(digits) BETWEEN 1 AND 18)
SELECT ac, earlier + 1 AS first_missing, page - 1 AS last_missing,
       page - earlier - 1 AS missing_pages
FROM (SELECT *, lag(page) OVER (PARTITION BY ac ORDER BY page) AS earlier FROM pages)
WHERE page - earlier > 1
"""

METER_DISCONTINUITIES = f"""{COMMON_CTES},
meters AS (
    SELECT ac, log_year, fl_serial, min(start_hobbs) AS hobbs_start, max(end_hobbs) AS hobbs_end
    FROM legs WHERE formatted_serial_number IS NOT NULL
    GROUP BY ALL HAVING hobbs_start IS NOT NULL AND hobbs_end IS NOT NULL)
SELECT * EXCLUDE (hobbs_end), if(hobbs_start > earlier_end, 'gap', 'overlap') AS break_kind,
       abs(hobbs_start - earlier_end) AS break_hours
FROM (SELECT *, max(hobbs_end) OVER (PARTITION BY ac ORDER BY hobbs_start, log_year, fl_serial
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_end
      FROM meters)
WHERE hobbs_start <> earlier_end AND break_hours > 0.005
"""

LEG_DISCONTINUITIES = f"""{COMMON_CTES},
paired AS (
    SELECT id, aircraft_id, lag(id) OVER flown AS previous_id,
           coalesce(departure_id <> lag(arrival_id) OVER flown, false) AS position_break,
           fuel_depart, lag(fuel_arrive + coalesce(fuel_uplift, 0)) OVER flown AS expected_fuel
    FROM entry_values
    WHERE aircraft_id IS NOT NULL AND flight_date IS NOT NULL AND take_off_utc IS NOT NULL
    WINDOW flown AS (PARTITION BY aircraft_id ORDER BY flight_date, take_off_utc, id))
SELECT *, coalesce(abs(fuel_depart - expected_fuel) > 0.5, false) AS fuel_break
FROM paired WHERE position_break OR fuel_break
"""

IDENTITY_GROUPS = """
WITH RECURSIVE named AS (
    SELECT id, dev_id, nullif(replace(replace(lower(name), ' ', ''), chr(160), ''), '') AS plain
    FROM pilot),
linked AS (
    SELECT a.id, b.id AS other FROM named a JOIN named b USING (dev_id)
    UNION SELECT a.id, b.id FROM named a JOIN named b USING (plain)),
reached AS (
    SELECT id, id AS other FROM pilot
    UNION SELECT r.id, l.other FROM reached r JOIN linked l ON l.id = r.other)
SELECT r.id, min(other) AS group_id, count(*) AS group_rows, count(DISTINCT dev_id) AS group_dev_ids
FROM reached r JOIN pilot ON pilot.id = other GROUP BY r.id
"""

DOUBLE_BOOKINGS = f"""{COMMON_CTES},
flights AS (
    SELECT crew_id, id, (flight_date_lt - DATE '1970-01-01') * 86400 + etd_utc AS departs,
           departs + ((eta_utc - etd_utc) % 86400 + 86400) % 86400 AS arrives
    FROM crew_schedules WHERE etd_utc <> 0 AND eta_utc <> 0 AND flight_date_lt IS NOT NULL)
SELECT crew_id, a.id AS first_id, b.id AS second_id,
       least(a.arrives, b.arrives) - greatest(a.departs, b.departs) AS overlap_seconds
FROM flights a JOIN flights b USING (crew_id) WHERE a.id < b.id AND overlap_seconds > 0
"""

AMBIGUOUS_KEYS = f"""{COMMON_CTES}
SELECT formatted_serial_number, ac, fl_serial, count(*) AS legs,
       split_part(formatted_serial_number, '_', 2) AS aircraft_registration,
       split_part(formatted_serial_number, '_', 3) AS raw_serial_number,
       count(*) OVER (PARTITION BY formatted_serial_number) AS pages_with_key
FROM legs GROUP BY formatted_serial_number, ac, fl_serial
QUALIFY aircraft_registration <> ac OR raw_serial_number <> fl_serial
"""

DUPLICATE_ENTRIES = f"""{COMMON_CTES}
SELECT formatted_serial_number, flight_date, take_off_utc, count(*) AS entries, first_id,
       CASE WHEN count(DISTINCT aircraft_id) > 1 THEN 'aircraft'
            WHEN count(DISTINCT flight_type_id) > 1 THEN 'customer'
            WHEN count(DISTINCT logsheet_id) > 1 THEN 'sheet' ELSE 'repeated' END AS cause,
       coalesce(sum(flight_hours_decimal) FILTER (id > first_id), 0) AS surplus_hours
FROM (SELECT *, min(id) OVER (PARTITION BY formatted_serial_number, flight_date, take_off_utc)
                AS first_id
      FROM entry_values)
WHERE formatted_serial_number IS NOT NULL AND flight_date IS NOT NULL AND take_off_utc IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

RECONCILED_LEGS = f"""{COMMON_CTES},
raw_side AS (
    SELECT formatted_serial_number, leg_date AS flight_date, take_off_utc, count(*) AS n,
           sum(leg_hours) AS hours, sum(landings)::BIGINT AS landings
    FROM settled WHERE formatted_serial_number IS NOT NULL GROUP BY ALL),
entry_side AS (
    SELECT formatted_serial_number, flight_date, take_off_utc, count(*) AS n,
           sum(flight_hours_decimal) AS hours, sum(legs)::BIGINT AS landings
    FROM entry_values
    WHERE formatted_serial_number IS NOT NULL AND flight_date < DATE '2025-03-12' GROUP BY ALL),
paired AS (
    SELECT coalesce(r.formatted_serial_number, e.formatted_serial_number)
               AS formatted_serial_number,
           coalesce(r.flight_date, e.flight_date) AS flight_date,
           coalesce(r.take_off_utc, e.take_off_utc) AS take_off_utc,
           coalesce(r.n, 0) AS raw_rows, coalesce(e.n, 0) AS entries,
           coalesce(r.hours, 0) AS raw_hours, coalesce(e.hours, 0) AS entry_hours,
           coalesce(r.landings, 0) AS raw_landings, coalesce(e.landings, 0) AS entry_landings
    FROM raw_side r FULL JOIN entry_side e
        ON r.formatted_serial_number = e.formatted_serial_number AND r.flight_date = e.flight_date
        AND r.take_off_utc IS NOT DISTINCT FROM e.take_off_utc)
SELECT *, CASE WHEN raw_rows = 0 THEN 'no_source'
               WHEN formatted_serial_number NOT IN (FROM loaded_keys) THEN 'not_loaded'
               WHEN entries = 0 THEN 'skipped'
               WHEN entries <> raw_rows THEN 'count_differs'
               WHEN raw_landings = entry_landings AND abs(raw_hours - entry_hours) < 0.005
                   THEN 'agrees'
               ELSE 'figures_differ' END AS outcome
FROM paired
"""
