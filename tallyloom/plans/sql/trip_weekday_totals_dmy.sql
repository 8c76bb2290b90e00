-- Trips and vehicles per trimmed base and day-first weekday.
SELECT regexp_replace(base_number, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS base_number, coalesce(['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(CASE WHEN regexp_full_match(regexp_replace(trip_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)') AND TRY_CAST(regexp_extract(regexp_replace(trip_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) BETWEEN 1 AND 9999 AND TRY_CAST(regexp_extract(regexp_replace(trip_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) BETWEEN 0 AND 108000 AND TRY_CAST(regexp_extract(regexp_replace(trip_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) BETWEEN 0 AND 3000000 THEN make_date(CAST(TRY_CAST(regexp_extract(regexp_replace(trip_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) AS INTEGER), 1, 1) + to_months(CAST(TRY_CAST(regexp_extract(regexp_replace(trip_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) - 1 AS INTEGER)) + to_days(CAST(TRY_CAST(regexp_extract(regexp_replace(trip_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) - 1 AS INTEGER)) END) + 1], '') AS weekday,
       CAST(SUM(trips) AS BIGINT) AS trips, CAST(SUM(active_vehicles) AS BIGINT) AS active_vehicles
FROM base_trips GROUP BY 1, 2
