-- Latest report of each base and date, with the mean trips of the seven days up to it.
WITH p AS (SELECT *, regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)$', ['m', 'd', 'y']) AS t
           FROM base_trips WHERE regexp_full_match(trip_date, '[0-9]+/[0-9]+/[0-9]+')),
d AS (SELECT base_number, trips, active_vehicles, reported_at,
             CAST(make_date(CAST(t.y AS INTEGER), 1, 1) + to_months(CAST(t.m AS INTEGER) - 1) + to_days(CAST(t.d AS INTEGER) - 1) AS DATE) AS trip_date FROM p),
c AS (SELECT base_number, trip_date, trips, active_vehicles FROM d QUALIFY row_number() OVER (
        PARTITION BY base_number, trip_date ORDER BY reported_at DESC, trips DESC NULLS LAST, active_vehicles DESC NULLS LAST) = 1)
SELECT *, AVG(trips) OVER (PARTITION BY base_number ORDER BY trip_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trips_7d FROM c
