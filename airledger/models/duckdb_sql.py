"""DuckDB SQL equivalents of the models that have a closed-form solution."""

FUEL_BURN_LINES = """
WITH usable AS (
    SELECT ac, leg_hours, fuel_depart - fuel_return AS burn FROM raw_flight_log
    WHERE leg_hours > 0 AND leg_hours <= 4 AND isfinite(leg_hours + burn) AND burn > 0),
lines AS (
    SELECT ac, count(*) AS legs, regr_slope(burn, leg_hours) AS burn_per_hour,
           regr_intercept(burn, leg_hours) AS burn_per_leg
    FROM usable GROUP BY ac HAVING count(*) >= 10 AND count(DISTINCT leg_hours) > 1)
SELECT ac, legs, burn_per_hour, burn_per_leg,
       sqrt(avg((burn - burn_per_leg - burn_per_hour * leg_hours) ** 2)) AS rmse
FROM lines JOIN usable USING (ac) GROUP BY ALL
"""
