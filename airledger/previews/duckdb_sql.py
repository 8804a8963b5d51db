"""DuckDB SQL reference queries that define the expected output of each preview."""

from airledger.plans.duckdb_sql import COMMON_CTES

RESOLVED_LEGS = f"""{COMMON_CTES}
SELECT ac, fl_serial, leg_date, take_off_utc, customer, pic, sic, from_code, to_code, aircraft_id,
       flight_type_id, pilot_id, copilot_id, departure_id, arrival_id
FROM resolved_legs
"""

LEG_NOTES = f"{COMMON_CTES} SELECT log_year, ac, fl_serial, leg_date, take_off_utc, notes FROM noted_legs"

CREWED_LEGS = f"""{COMMON_CTES}
SELECT ac, fl_serial, leg_date, take_off_utc, pic, sic, pilot_id, copilot_id
FROM noted_legs WHERE pilot_id IS NOT NULL OR copilot_id IS NOT NULL
"""

BLOCK_TIMES = r"""
WITH parts AS (
    SELECT written,
           regexp_extract(
               written,
               '^ *(?:(-)|(\d{1,4}) days? )?(\d{1,4}):([0-5]\d):([0-5]\d)(?:\.\d+)? *$',
               ['minus', 'd', 'h', 'm', 's']) AS p
    FROM (SELECT DISTINCT unnest([block_off_utc, block_on_utc]) AS written FROM raw_flight_log)),
parsed AS (
    SELECT written,
           coalesce(if(p.minus = '-', -1, 1) * (
               coalesce(TRY_CAST(p.d AS BIGINT), 0) * 86400 + TRY_CAST(p.h AS BIGINT) * 3600
               + TRY_CAST(p.m AS BIGINT) * 60 + TRY_CAST(p.s AS BIGINT)), 0) AS length,
           (length % 3600 + 3600) % 3600 AS rest, (length - rest) // 3600 AS whole_hours,
           printf('%02d:%02d:%02d', whole_hours, rest // 60, rest % 60) AS shown,
           printf('%02d:%02d:%02d', (whole_hours % 24 + 24) % 24, rest // 60, rest % 60) AS clock
    FROM parts)
SELECT ac, leg_date, block_off_utc, block_on_utc, f.length AS off_seconds, n.length AS on_seconds,
       f.shown AS off_text, n.shown AS on_text, f.clock AS off_clock, n.clock AS on_clock
FROM raw_flight_log
JOIN parsed f ON f.written IS NOT DISTINCT FROM block_off_utc
JOIN parsed n ON n.written IS NOT DISTINCT FROM block_on_utc
"""

UNEXPORTED_LEGS = f"""{COMMON_CTES}
SELECT formatted_serial_number, leg_date, take_off_utc, from_code, to_code
FROM settled ANTI JOIN exported USING (formatted_serial_number)
WHERE formatted_serial_number IS NOT NULL
"""

YEAR_LEGS = f"""{COMMON_CTES}
SELECT rank() OVER (ORDER BY leg_date DESC) AS date_rank, formatted_serial_number, leg_date,
       take_off_utc, from_code, to_code, pic
FROM settled WHERE log_year = 2025 ORDER BY leg_date DESC
"""

ALL_SHEETS = f"""{COMMON_CTES}
SELECT NULL::BIGINT AS id, NULL::VARCHAR AS doc_img, flight_date, hobbs_start, hobbs_end,
       total_flight_hours_decimal, NULL::BIGINT AS legs_start, NULL::BIGINT AS legs_end, total_legs,
       NULL::TIMESTAMP AS created, NULL::TIMESTAMP AS updated, NULL::INT AS is_verified,
       NULL::INT AS status, NULL::BIGINT AS created_by_id, NULL::BIGINT AS updated_by_id,
       NULL::BIGINT AS verified_by_id,
       split_part(formatted_serial_number, '_', 3) AS raw_serial_number, formatted_serial_number,
       split_part(formatted_serial_number, '_', 2) AS aircraft_registration, dev_id AS aircraft_id
FROM rolled_up
LEFT JOIN aircraft_detail a ON a.aircraft_registration = split_part(formatted_serial_number, '_', 2)
"""

FIRST_SHEETS = (
    f"{COMMON_CTES} FROM sheet_totals ORDER BY formatted_serial_number LIMIT 5"
)

KEYS_OF_ENTERED_SHEETS = f"""{COMMON_CTES}
SELECT DISTINCT formatted_serial_number, formatted_serial_number IN (FROM loaded_keys) AS on_entry
FROM logbook_sheet
WHERE formatted_serial_number IS NOT NULL AND id IN (SELECT logsheet_id FROM logbook_entry)
"""

PENDING_SHEETS = f"{COMMON_CTES} FROM new_sheets"

PENDING_ENTRIES = f"""{COMMON_CTES}
FROM settled_entries ANTI JOIN loaded_keys USING (formatted_serial_number)
LEFT JOIN sheet_ids USING (formatted_serial_number)
"""

PENDING_COUNTS = f"""{COMMON_CTES},
unloaded AS (
    FROM settled ANTI JOIN loaded_keys USING (formatted_serial_number)
    WHERE formatted_serial_number IS NOT NULL),
all_sheets AS (
    SELECT formatted_serial_number FROM logbook_sheet
    UNION ALL SELECT formatted_serial_number FROM new_sheets)
SELECT (SELECT count(*) FROM legs) AS raw_legs,
       (SELECT count(*) FROM settled) AS settled_legs,
       (SELECT count(*) FROM settled WHERE formatted_serial_number IS NULL) AS keyless_legs,
       (SELECT count(*) FROM settled NATURAL JOIN loaded_keys) AS skipped_legs,
       (SELECT count(*) FROM unloaded) AS new_legs,
       (SELECT count(*) FROM unloaded
        ANTI JOIN (FROM flight_customer WHERE dev_id IS NOT NULL) USING (customer)) AS untyped_legs,
       (SELECT count(*) FROM logbook_sheet) AS stored_sheets,
       (SELECT count(*) FROM loaded_keys) AS loaded_keys,
       (SELECT count(DISTINCT formatted_serial_number) FROM new_sheets) AS new_sheet_keys,
       (SELECT count(*) FROM new_sheets) AS pending_sheets,
       (SELECT count(*) FROM settled_entries ANTI JOIN loaded_keys USING (formatted_serial_number)
        LEFT JOIN all_sheets USING (formatted_serial_number)) AS pending_entries
"""

PENDING_LOCAL_TIMES = f"""{COMMON_CTES}
SELECT *, (old_etd_lt IS NOT NULL AND etd_lt IS NULL)
          OR (old_eta_lt IS NOT NULL AND eta_lt IS NULL) AS loses_time
FROM (SELECT s.id, s.etd_lt AS old_etd_lt, s.eta_lt AS old_eta_lt,
             (etd_utc + d.shift) % 86400 AS etd_lt, (eta_utc + a.shift) % 86400 AS eta_lt
      FROM flight_schedule s
      LEFT JOIN zones d ON d.id = departure_id LEFT JOIN zones a ON a.id = arrival_id
      WHERE (etd_utc IS NOT NULL OR eta_utc IS NOT NULL) AND (s.etd_lt IS NULL OR s.eta_lt IS NULL)
        AND (departure_id IS NOT NULL OR arrival_id IS NOT NULL))
"""

RANKED_DEPARTURES = f"{COMMON_CTES} FROM ranked_departures"
