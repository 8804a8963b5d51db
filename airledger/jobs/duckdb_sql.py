"""DuckDB SQL equivalents of each job's result. New ids are omitted, as their order may vary."""

from airledger.audits.duckdb_sql import IDENTITY_GROUPS
from airledger.plans.duckdb_sql import COMMON_CTES, nan_to_null_sql
from airledger.previews.duckdb_sql import PENDING_ENTRIES, PENDING_SHEETS
from airledger.schemas import SHEET

# Post-processes the ``schedules`` CTE, which must be defined earlier in the query.
COMPLETED_CTE = """
completed AS (
    SELECT s.* EXCLUDE (pending) REPLACE (
        CASE WHEN pending THEN (etd_utc + d.shift) % 86400 ELSE etd_lt END AS etd_lt,
        CASE WHEN pending THEN (eta_utc + a.shift) % 86400 ELSE eta_lt END AS eta_lt,
        CASE WHEN d.id IS NULL THEN base_id ELSE d.base END AS base_id,
        CASE WHEN d.id IS NULL THEN area_id ELSE d.area END AS area_id,
        1 AS flight_status_id)
    FROM (SELECT *, (etd_utc IS NOT NULL OR eta_utc IS NOT NULL)
                    AND (etd_lt IS NULL OR eta_lt IS NULL)
                    AND (departure_id IS NOT NULL OR arrival_id IS NOT NULL) AS pending
          FROM schedules) s
    LEFT JOIN zones d ON d.id = departure_id LEFT JOIN zones a ON a.id = arrival_id)
"""

RELOADED_CTE = """
reloaded AS (
    SELECT e.*, coalesce(take_off_utc, 0) AS etd_utc, coalesce(land_utc, 0) AS eta_utc,
           (etd_utc + d.shift) % 86400 AS etd_lt, (eta_utc + a.shift) % 86400 AS eta_lt,
           d.base AS base_id, d.area AS area_id
    FROM settled_entries e
    LEFT JOIN zones d ON d.id = departure_id LEFT JOIN zones a ON a.id = arrival_id)
"""

NEW_SHEETS = PENDING_SHEETS

NEW_ENTRIES = PENDING_ENTRIES

SHEET_STATUS_AFTER_LOAD = f"""{COMMON_CTES},
schedules AS (FROM flight_schedule), {COMPLETED_CTE},
run AS (
    SELECT count(formatted_serial_number) > 0 AS post_processed
    FROM settled ANTI JOIN loaded_keys USING (formatted_serial_number)),
all_sheets AS (
    SELECT id, formatted_serial_number, is_verified FROM logbook_sheet
    UNION ALL SELECT NULL, formatted_serial_number, 0 FROM new_sheets),
all_entries AS (
    SELECT t.formatted_serial_number, flight_hours_decimal AS hours, is_locked,
           s.id IS NOT NULL AS scheduled,
           CASE WHEN (FROM run) THEN c.etd_lt ELSE s.etd_lt END IS NOT NULL AS timed,
           e.id IN (SELECT schedule_id FROM entry_x_schedule WHERE log_entry_id = schedule_id)
               AS linked
    FROM entry_values e JOIN logbook_sheet t ON t.id = logsheet_id
    LEFT JOIN flight_schedule s ON s.id = e.id LEFT JOIN completed c ON c.id = e.id
    UNION ALL
    SELECT formatted_serial_number, flight_hours_decimal, 0, true, shift IS NOT NULL, true
    FROM settled_entries ANTI JOIN loaded_keys USING (formatted_serial_number)
    JOIN all_sheets USING (formatted_serial_number) LEFT JOIN zones ON zones.id = departure_id),
sheet_counts AS (
    SELECT formatted_serial_number, count(*) AS sheets,
           count(is_verified) FILTER (is_verified = 1 OR (FROM run)) AS verified_sheets
    FROM all_sheets WHERE formatted_serial_number IS NOT NULL GROUP BY ALL)
SELECT formatted_serial_number, sheets, verified_sheets, count(scheduled) AS entries,
       coalesce(sum(hours), 0) AS entry_hours,
       count(is_locked) FILTER (is_locked = 1 OR (FROM run)) AS locked_entries,
       count(*) FILTER (scheduled) AS scheduled_entries, count(*) FILTER (timed) AS timed_entries,
       count(*) FILTER (linked) AS linked_entries
FROM sheet_counts LEFT JOIN all_entries USING (formatted_serial_number)
GROUP BY formatted_serial_number, sheets, verified_sheets
"""

RELOADED_ENTRIES = f"""{COMMON_CTES}, {RELOADED_CTE}
SELECT formatted_serial_number, flight_date, flight_hours_decimal, logsheet_id, aircraft_id,
       flight_type_id, pilot_id, copilot_id, departure_id, arrival_id, etd_utc, eta_utc, etd_lt,
       eta_lt, base_id, area_id, 1 AS is_locked
FROM reloaded LEFT JOIN sheet_ids USING (formatted_serial_number)
"""

# Includes all legs that tie for a day's first departure; the roster keeps only one of them.
FIRST_ROSTER_CANDIDATES = f"""{COMMON_CTES}, {RELOADED_CTE}
SELECT DISTINCT crew_id AS pilot, flight_date AS duty_date, etd_lt AS first_etd_lt,
       base_id AS base, 2 AS status
FROM (SELECT unnest([pilot_id, copilot_id]) AS crew_id, * FROM reloaded)
WHERE crew_id IS NOT NULL
QUALIFY etd_lt = min(etd_lt) OVER (PARTITION BY crew_id, flight_date)
"""

SHEETS_BY_RUN = f"""{COMMON_CTES},
sheet_runs AS (
    SELECT formatted_serial_number, if(leg_date < DATE '2025-01-01', 1, 2) AS sheet_run,
           coalesce(sum(landings), 0)::BIGINT AS total_legs
    FROM settled WHERE formatted_serial_number IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY formatted_serial_number ORDER BY sheet_run) = 1),
entry_runs AS (
    SELECT formatted_serial_number, if(flight_date < DATE '2025-01-01', 1, 2) AS entry_run,
           count(*) AS entries
    FROM settled_entries
    LEFT JOIN aircraft_detail ON aircraft_registration = split_part(formatted_serial_number, '_', 2)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY formatted_serial_number ORDER BY entry_run) = 1)
SELECT * REPLACE (coalesce(entries, 0) AS entries)
FROM sheet_runs LEFT JOIN entry_runs USING (formatted_serial_number)
"""

SETTLED_LEGS = f"{COMMON_CTES} FROM settled"

LEG_VALIDATION_RESULTS = f"""{COMMON_CTES}
SELECT log_year, ac, fl_serial, leg_date, take_off_utc, customer,
       CASE WHEN leg_date IS NULL THEN 'no_date'
            WHEN leg_date >= DATE '2025-03-12' THEN 'unsettled'
            WHEN formatted_serial_number IS NULL THEN 'no_sheet_key'
            WHEN formatted_serial_number IN (FROM loaded_keys) THEN 'already_loaded'
            WHEN customer IN (SELECT customer FROM flight_customer WHERE dev_id IS NOT NULL)
                THEN 'accepted'
            ELSE 'no_flight_type' END AS verdict
FROM legs
"""

VALID_EXPORT_LINES = f"{COMMON_CTES} FROM exported"

LATEST_SCHEDULES = f"""{COMMON_CTES},
times AS (SELECT DISTINCT unnest([etd_utc, eta_utc]) AS s FROM implied_schedules),
texts AS (
    SELECT s, (s % 3600 + 3600) % 3600 AS rest,
           printf('%02d:%02d:%02d', (s - rest) // 3600, rest // 60, rest % 60) AS shown
    FROM times)
SELECT i.*, d.shown AS etd_text, a.shown AS eta_text
FROM implied_schedules i JOIN logbook_entry USING (id) ANTI JOIN flight_schedule USING (id)
JOIN texts d ON d.s = etd_utc JOIN texts a ON a.s = eta_utc
WHERE created::DATE = (SELECT max(created)::DATE FROM logbook_entry)
"""

COMPLETED_SCHEDULES = f"{COMMON_CTES}, schedules AS (FROM flight_schedule), {COMPLETED_CTE} FROM completed"

UPDATED_FLAGS = """
SELECT 'entry' AS record_kind, id, e.is_locked * 0 + 1 AS is_locked,
       e.is_verified * 0 + 1 AS is_verified,
       coalesce(e.is_locked <> 1 OR e.is_verified <> 1, false) AS changed
FROM logbook_entry e
UNION ALL
SELECT 'sheet', id, NULL, is_verified * 0 + 1, coalesce(is_verified <> 1, false) FROM logbook_sheet
"""

REBUILT_ROSTER = f"{COMMON_CTES} FROM rebuilt_roster"

MISSING_DUTY_DAYS = f"""{COMMON_CTES}
FROM rebuilt_roster ANTI JOIN flight_pilot_schedule USING (pilot, duty_date)
"""

POST_PROCESSED_ENTRIES = f"""{COMMON_CTES},
schedules AS (
    FROM flight_schedule
    UNION ALL BY NAME FROM implied_schedules ANTI JOIN flight_schedule USING (id)),
{COMPLETED_CTE}
SELECT id, id NOT IN (SELECT id FROM flight_schedule) AS schedule_added,
       id NOT IN (SELECT schedule_id FROM entry_x_schedule WHERE log_entry_id = schedule_id)
           AS link_added,
       flight_date_lt, etd_utc, eta_utc, etd_lt, eta_lt, base_id
FROM completed SEMI JOIN logbook_entry USING (id)
WHERE schedule_added OR link_added
"""

MERGED_SHEETS = f"""{COMMON_CTES}
SELECT s.id AS stored_id, if(s.id IS NULL, 'inserted', 'updated') AS outcome, t.*
FROM sheet_totals t LEFT JOIN logbook_sheet s USING (formatted_serial_number)
UNION ALL
SELECT id, 'kept', formatted_serial_number, flight_date, hobbs_start, hobbs_end,
       total_flight_hours_decimal, total_legs
FROM logbook_sheet ANTI JOIN sheet_totals USING (formatted_serial_number)
"""

REMAINING_SHEETS = f"""{COMMON_CTES}
SELECT * EXCLUDE (created)
FROM logbook_sheet ANTI JOIN exported USING (flight_date, formatted_serial_number)
"""

BACKFILLED_ENTRIES = f"""{COMMON_CTES}
SELECT formatted_serial_number, flight_date, take_off_utc, logsheet_id, aircraft_id, flight_type_id,
       pilot_id, copilot_id, departure_id, arrival_id, flight_hours_decimal, notes
FROM settled_entries n SEMI JOIN loaded_keys USING (formatted_serial_number)
LEFT JOIN sheet_ids USING (formatted_serial_number)
WHERE NOT EXISTS (
    FROM logbook_entry e
    WHERE e.formatted_serial_number = n.formatted_serial_number AND e.flight_date = n.flight_date
      AND e.take_off_utc IS NOT DISTINCT FROM n.take_off_utc)
"""

IDS_FROM_NOTES = f"""{COMMON_CTES},
noted AS (
    SELECT *, string_split(notes, ';') AS pieces,
           nullif([p[10:] FOR p IN pieces IF starts_with(p, 'dep_code=')][1], 'None') AS from_code,
           nullif([p[10:] FOR p IN pieces IF starts_with(p, 'arr_code=')][1], 'None') AS to_code,
           nullif([p[7:] FOR p IN pieces IF starts_with(p, 'pilot=')][1], 'None') AS pic,
           nullif([p[9:] FOR p IN pieces IF starts_with(p, 'copilot=')][1], 'None') AS sic
    FROM logbook_entry WHERE notes IS NOT NULL)
SELECT id, coalesce(e.departure_id, d.dev_id) AS departure_id,
       coalesce(e.arrival_id, a.dev_id) AS arrival_id, coalesce(e.pilot_id, p.dev_id) AS pilot_id,
       coalesce(e.copilot_id, c.dev_id) AS copilot_id,
       list_count([d.dev_id, a.dev_id, p.dev_id, c.dev_id])::INT AS filled
FROM noted e
LEFT JOIN airport_codes d ON d.code = if(e.departure_id IS NULL, from_code, NULL)
LEFT JOIN airport_codes a ON a.code = if(e.arrival_id IS NULL, to_code, NULL)
LEFT JOIN crew_names p ON p.name = if(e.pilot_id IS NULL, pic, NULL)
LEFT JOIN crew_names c ON c.name = if(e.copilot_id IS NULL, sic, NULL)
"""

RELINKED_ENTRIES = """
WITH first_sheets AS (
    SELECT formatted_serial_number, min(id) AS first_id FROM logbook_sheet GROUP BY ALL)
SELECT e.id,
       CASE WHEN e.logsheet_id IS NULL THEN 'unset' WHEN s.id IS NULL THEN 'dangling'
            ELSE 'other_key' END AS problem,
       e.logsheet_id AS old_logsheet_id, coalesce(first_id, e.logsheet_id) AS logsheet_id,
       first_id IS NOT NULL AS relinked
FROM logbook_entry e LEFT JOIN first_sheets USING (formatted_serial_number)
LEFT JOIN logbook_sheet s ON s.id = e.logsheet_id
WHERE e.formatted_serial_number IS NOT NULL
  AND s.formatted_serial_number IS DISTINCT FROM e.formatted_serial_number
"""

DRIFTED_SCHEDULES = f"""{COMMON_CTES}
SELECT *, if(id IN (SELECT id FROM flight_schedule), 'updated', 'inserted') AS outcome
FROM (FROM implied_schedules
      EXCEPT
      SELECT id, flight_date_lt, etd_utc, eta_utc,
             if(isnan(flight_time_decimal), NULL, flight_time_decimal),
             flight_type_id, departure_id, arrival_id, aircraft_id, pilot_id, copilot_id, notes
      FROM flight_schedule)
"""

ENTRY_SURVIVORS = """
WITH ranked AS (
    SELECT id, CASE WHEN formatted_serial_number IS NULL OR flight_date IS NULL
                         OR take_off_utc IS NULL THEN id
                    ELSE min(id) OVER (PARTITION BY formatted_serial_number, flight_date,
                                                    take_off_utc) END AS kept_id
    FROM logbook_entry),
gone AS (SELECT id FROM ranked WHERE id <> kept_id),
links AS (
    SELECT unnest(list_distinct([log_entry_id, schedule_id])) AS id,
           log_entry_id IN (FROM gone) OR schedule_id IN (FROM gone) AS deleted
    FROM entry_x_schedule)
SELECT id, kept_id, id <> kept_id AS removed,
       id = kept_id AND id IN (SELECT id FROM flight_schedule) AS has_schedule,
       count(*) FILTER (deleted) AS links_removed, count(*) FILTER (NOT deleted) AS links_left
FROM ranked LEFT JOIN links USING (id) GROUP BY id, kept_id
"""

_FIRST_NON_NULL_VALUES = ", ".join(
    f"first({name} ORDER BY id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in SHEET.columns
    if name not in ("id", "created")
)

SHEET_SURVIVORS = f"""
WITH sheets AS (
    SELECT {nan_to_null_sql(SHEET)},
           if(formatted_serial_number IS NULL, id,
              min(id) OVER (PARTITION BY formatted_serial_number)) AS kept_id,
           (SELECT count(*) FROM logbook_entry WHERE logsheet_id = s.id) AS own_entries
    FROM logbook_sheet s)
SELECT kept_id AS id, {_FIRST_NON_NULL_VALUES}, count(*) - 1 AS removed_sheets,
       sum(own_entries)::BIGINT AS entries,
       sum(if(sheets.id = kept_id, 0, own_entries))::BIGINT AS moved_entries
FROM sheets GROUP BY kept_id
"""

MERGED_CREW = f"""{COMMON_CTES},
people AS (
    SELECT DISTINCT dev_id, first(dev_id) OVER (PARTITION BY group_id ORDER BY id) AS person
    FROM ({IDENTITY_GROUPS}) JOIN pilot USING (id) WHERE dev_id IS NOT NULL),
flown AS (
    SELECT coalesce(person, crew_id) AS person, id, flight_hours_decimal,
           bool_or(person <> crew_id) AS moved
    FROM crew_entries LEFT JOIN people ON dev_id = crew_id GROUP BY 1, 2, 3),
planned AS (
    SELECT DISTINCT coalesce(person, crew_id) AS person, id, flight_date_lt, etd_lt
    FROM crew_schedules LEFT JOIN people ON dev_id = crew_id)
SELECT crew_id,
       (SELECT count(*) FROM people WHERE person = crew_id AND dev_id <> crew_id) AS retired_ids,
       (SELECT count(*) FROM flown WHERE person = crew_id) AS entries,
       (SELECT count(*) FROM flown WHERE person = crew_id AND moved) AS moved_entries,
       (SELECT count(*) FROM planned WHERE person = crew_id) AS schedules,
       (SELECT coalesce(sum(flight_hours_decimal), 0) FROM flown WHERE person = crew_id)
           AS flight_hours,
       (SELECT count(DISTINCT flight_date_lt) FROM planned
        WHERE person = crew_id AND etd_lt IS NOT NULL) AS duty_days
FROM (SELECT person AS crew_id FROM people
      UNION SELECT person FROM flown UNION SELECT person FROM planned)
"""
