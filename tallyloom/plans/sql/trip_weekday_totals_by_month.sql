-- Trips and vehicles per base, month and month-first weekday, untrimmed.
WITH t AS (SELECT base_number, CASE WHEN regexp_full_match(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)') AND TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) BETWEEN 1 AND 9999 AND TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) BETWEEN 0 AND 108000 AND TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) BETWEEN 0 AND 3000000 THEN make_date(CAST(TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) AS INTEGER), 1, 1) + to_months(CAST(TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) - 1 AS INTEGER)) + to_days(CAST(TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) - 1 AS INTEGER)) END AS d, trips, active_vehicles FROM base_trips)
SELECT base_number, coalesce(strftime(d, '%Y-%m'), '') AS month, coalesce(['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(d) + 1], '') AS weekday,
       CAST(SUM(trips) AS BIGINT) AS trips, CAST(SUM(active_vehicles) AS BIGINT) AS active_vehicles
FROM t GROUP BY 1, 2, 3
