-- Per base, the weekday with most trips by month-first totals, ties to the earlier label.
WITH t AS (SELECT base_number, coalesce(['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(CASE WHEN regexp_full_match(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)') AND TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) BETWEEN 1 AND 9999 AND TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) BETWEEN 0 AND 108000 AND TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) BETWEEN 0 AND 3000000 THEN make_date(CAST(TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) AS INTEGER), 1, 1) + to_months(CAST(TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 1) AS BIGINT) - 1 AS INTEGER)) + to_days(CAST(TRY_CAST(regexp_extract(trip_date, '([0-9]+)/([0-9]+)/([0-9]+)', 2) AS BIGINT) - 1 AS INTEGER)) END) + 1], '') AS weekday,
       CAST(SUM(trips) AS BIGINT) AS trips, CAST(SUM(active_vehicles) AS BIGINT) AS active_vehicles
FROM base_trips GROUP BY 1, 2)
SELECT base_number, weekday, trips FROM (
  SELECT base_number, weekday, trips, row_number() OVER (PARTITION BY base_number ORDER BY trips DESC,
         list_position(['SUN','MON','TUE','WED','THR','FRI','SAT'], weekday)) AS rn
  FROM t WHERE weekday <> '' AND trips IS NOT NULL) WHERE rn = 1
