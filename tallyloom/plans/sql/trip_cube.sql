-- Trips and vehicles by base, month and weekday, with every subtotal and the grand total.
WITH p AS (SELECT *, regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)$', ['m', 'd', 'y']) AS t,
                  regexp_full_match(trip_date, '[0-9]+/[0-9]+/[0-9]+') AS readable FROM base_trips),
d AS (SELECT base_number, trips, active_vehicles, reported_at,
             CASE WHEN readable THEN CAST(make_date(TRY_CAST(t.y AS INTEGER), 1, 1) + to_months(TRY_CAST(t.m AS INTEGER) - 1)
                                          + to_days(TRY_CAST(t.d AS INTEGER) - 1) AS DATE) END AS day FROM p),
k AS (SELECT base_number, CAST(date_trunc('month', day) AS DATE) AS month, trips, active_vehicles,
             coalesce(['SUN', 'MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT'][dayofweek(day) + 1], '') AS weekday FROM d)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(base_number) = 0 THEN 'base_number' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END,
                                 CASE WHEN grouping(weekday) = 0 THEN 'weekday' END), ''), 'total') AS level,
       base_number, month, weekday, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(active_vehicles) AS BIGINT) AS active_vehicles
FROM k GROUP BY CUBE (base_number, month, weekday)
