"""DuckDB SQL reference implementation of the logbook rules, used to test the Spark jobs.

Each package has a module with this name that defines one query constant per result. All queries
build on the common CTEs below and favor readability over performance.
"""

from airledger.schemas import DOUBLE, ENTRY, RAW_LOG, Table


def nan_to_null_sql(table: Table) -> str:
    """Return a SQL select list of all columns in ``table``, with NaN replaced by null.

    ``isnan`` is required because DuckDB evaluates NaN comparisons using Parquet min/max statistics.
    """
    double_columns = [name for name, dtype in table.types.items() if dtype == DOUBLE]
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return f"* REPLACE ({replacements})"


COMMON_CTES = f"""
WITH RECURSIVE
legs AS (
    SELECT log_year || '_' || ac || '_' || fl_serial AS formatted_serial_number,
           {nan_to_null_sql(RAW_LOG)}
    FROM raw_flight_log),
entry_values AS (SELECT {nan_to_null_sql(ENTRY)} FROM logbook_entry),
settled AS (FROM legs WHERE leg_date < DATE '2025-03-12'),
loaded_keys AS (
    SELECT DISTINCT formatted_serial_number FROM logbook_entry
    WHERE formatted_serial_number IS NOT NULL),
crew_names AS (
    SELECT name, dev_id FROM pilot QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1),
airport_codes AS (
    SELECT code, dev_id
    FROM (SELECT icao_code AS code, 1 AS choice, dev_id FROM airport
          UNION ALL SELECT iata_code, 2, dev_id FROM airport)
    WHERE dev_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY choice, dev_id) = 1),
zones AS (SELECT *, TRY_CAST(round(tz_offset * 3600) AS BIGINT) AS shift FROM flight_airport),
noted_legs AS (
    SELECT legs.*, p.dev_id AS pilot_id, c.dev_id AS copilot_id,
           d.dev_id AS departure_id, a.dev_id AS arrival_id,
           nullif(concat_ws(';',
               CASE WHEN d.dev_id IS NULL THEN 'dep_code=' || coalesce(from_code, 'None')
                    || ';dep_name=' || coalesce(dep, 'None') END,
               CASE WHEN a.dev_id IS NULL THEN 'arr_code=' || coalesce(to_code, 'None')
                    || ';arr_name=' || coalesce(arr, 'None') END,
               CASE WHEN p.dev_id IS NULL THEN 'pilot=' || coalesce(pic, 'None') END,
               CASE WHEN c.dev_id IS NULL THEN 'copilot=' || sic END), '') AS notes
    FROM legs
    LEFT JOIN crew_names p ON p.name = pic LEFT JOIN crew_names c ON c.name = sic
    LEFT JOIN airport_codes d ON d.code = from_code LEFT JOIN airport_codes a ON a.code = to_code),
resolved_legs AS (
    SELECT l.*, a.dev_id AS aircraft_id, c.dev_id AS flight_type_id
    FROM noted_legs l
    LEFT JOIN aircraft_detail a ON aircraft_registration = ac
    LEFT JOIN flight_customer c ON c.customer = l.customer),
possible_entries AS (
    SELECT formatted_serial_number, fl_serial AS raw_serial_number, leg_date AS flight_date,
           aircraft_id, flight_type_id, pilot_id, copilot_id, departure_id, arrival_id,
           round_even(start_hobbs * 1000, 0) / 1000 AS hobbs_before,
           round_even(end_hobbs * 1000, 0) / 1000 AS hobbs_after,
           round_even(leg_hours * 1000, 0) / 1000 AS flight_hours_decimal,
           landings AS legs, adult AS pax_adult, child AS pax_child, infant AS pax_infant,
           crew AS pax_crew, kg AS cargo_kg, fuel_return AS fuel_arrive,
           coalesce(refuelling, 0) AS fuel_uplift, (refuelling IS NOT NULL)::INT AS is_refueled,
           notes, take_off_utc, land_utc, block_on_utc, block_off_utc, total_weight_kg, taxi_time,
           tach_time, eng1_cycle, eng2_cycle, fuel_depart, refuel_before_departure,
           refuel_after_arrival, verified_by_id, 41::BIGINT AS created_by_user_id
    FROM resolved_legs
    WHERE formatted_serial_number IS NOT NULL AND leg_date IS NOT NULL
      AND flight_type_id IS NOT NULL),
settled_entries AS (FROM possible_entries WHERE flight_date < DATE '2025-03-12'),
sheet_ids AS (SELECT formatted_serial_number, id AS logsheet_id FROM logbook_sheet),
rolled_up AS (
    SELECT formatted_serial_number, min(leg_date) AS flight_date,
           min(start_hobbs) AS hobbs_start, max(end_hobbs) AS hobbs_end,
           round_even(coalesce(sum(leg_hours), 0) * 1000, 0) / 1000 AS total_flight_hours_decimal,
           coalesce(sum(landings), 0)::BIGINT AS total_legs
    FROM settled WHERE formatted_serial_number IS NOT NULL GROUP BY ALL),
sheet_totals AS (
    SELECT * REPLACE (round_even(hobbs_start * 1000, 0) / 1000 AS hobbs_start,
                      round_even(hobbs_end * 1000, 0) / 1000 AS hobbs_end)
    FROM rolled_up),
new_sheets AS (
    SELECT t.*, split_part(formatted_serial_number, '_', 3) AS raw_serial_number,
           dev_id AS aircraft_id
    FROM sheet_totals t ANTI JOIN logbook_sheet USING (formatted_serial_number)
    LEFT JOIN aircraft_detail
        ON aircraft_registration = split_part(formatted_serial_number, '_', 2)),
implied_schedules AS (
    SELECT id, flight_date AS flight_date_lt, coalesce(take_off_utc, 0) AS etd_utc,
           coalesce(land_utc, 0) AS eta_utc,
           flight_hours_decimal AS flight_time_decimal, flight_type_id,
           departure_id, arrival_id, aircraft_id, pilot_id, copilot_id, notes
    FROM entry_values),
crew_schedules AS (
    SELECT pilot_id AS crew_id, * FROM flight_schedule WHERE pilot_id IS NOT NULL
    UNION SELECT copilot_id, * FROM flight_schedule WHERE copilot_id IS NOT NULL),
crew_entries AS (
    SELECT pilot_id AS crew_id, * FROM entry_values WHERE pilot_id IS NOT NULL
    UNION SELECT copilot_id, * FROM entry_values WHERE copilot_id IS NOT NULL),
ranked_departures AS (
    SELECT crew_id AS pilot, flight_date_lt AS duty_date, etd_lt, id AS schedule_id,
           base_id AS base,
           row_number() OVER (PARTITION BY crew_id, flight_date_lt ORDER BY etd_lt, id)
               AS departure_rank
    FROM crew_schedules WHERE flight_date_lt IS NOT NULL AND etd_lt IS NOT NULL),
rebuilt_roster AS (
    SELECT pilot, duty_date, base, 2 AS status, NULL::VARCHAR AS notes
    FROM ranked_departures WHERE departure_rank = 1),
export_fields AS (
    SELECT export_file, line_no,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"')
                 ELSE left(field, -1) END
            FOR field IN regexp_extract_all(line_text || ';', '("([^"]|"")*"|[^;"]*);')] AS fields
    FROM sheet_export_line
    WHERE line_no <> 1 AND regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^;"]*);){{4}}')),
exported AS (
    SELECT export_file, line_no, TRY_CAST(fields[1] AS BIGINT) AS id,
           fields[3] AS formatted_serial_number,
           CASE WHEN regexp_full_match(fields[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND fields[2] >= '0001' THEN TRY_CAST(fields[2] AS DATE) END AS flight_date
    FROM export_fields WHERE regexp_full_match(fields[1], '[0-9]{{1,18}}') AND fields[3] <> '')
"""
