-- Runs of consecutive reported dates of each base, and the dates missing before the next run.
WITH p AS (SELECT *, regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)$', ['m', 'd', 'y']) AS t,
                  regexp_full_match(trip_date, '[0-9]+/[0-9]+/[0-9]+') AS readable FROM base_trips),
d AS (SELECT base_number, trips, active_vehicles, reported_at,
             CASE WHEN readable THEN CAST(make_date(TRY_CAST(t.y AS INTEGER), 1, 1) + to_months(TRY_CAST(t.m AS INTEGER) - 1)
                                          + to_days(TRY_CAST(t.d AS INTEGER) - 1) AS DATE) END AS day FROM p),
e AS (SELECT DISTINCT base_number, day FROM d WHERE day IS NOT NULL),
n AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY base_number ORDER BY day) AS INTEGER) AS run FROM e),
r AS (SELECT base_number, min(day) AS first_date, max(day) AS last_date, CAST(count(*) AS INTEGER) AS days FROM n GROUP BY base_number, run)
SELECT *, lead(first_date) OVER (PARTITION BY base_number ORDER BY first_date) - last_date - 1 AS missing_days FROM r
