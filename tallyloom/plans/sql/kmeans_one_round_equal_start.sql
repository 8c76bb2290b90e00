-- One k-means round from two centres at (0.5, 0.5).
WITH p0 AS (SELECT row_number() OVER () AS pid, point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL),
c1 AS (SELECT * FROM (VALUES (0, CAST(CAST(0.5 AS FLOAT) AS DOUBLE), CAST(CAST(0.5 AS FLOAT) AS DOUBLE)), (1, CAST(CAST(0.5 AS FLOAT) AS DOUBLE), CAST(CAST(0.5 AS FLOAT) AS DOUBLE))) v(cluster, cx, cy)),
a1 AS (SELECT * FROM (SELECT p.*, c.cluster, row_number() OVER (PARTITION BY p.pid ORDER BY
      sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cluster) AS rn
   FROM p0 p, c1 c) WHERE rn = 1),
m1 AS (SELECT cluster, AVG(x) AS mx, AVG(y) AS my, COUNT(*) AS n FROM a1 GROUP BY cluster),
c2 AS (SELECT c.cluster, coalesce(CAST(CAST(m.mx AS FLOAT) AS DOUBLE), c.cx) AS cx, coalesce(CAST(CAST(m.my AS FLOAT) AS DOUBLE), c.cy) AS cy FROM c1 c LEFT JOIN m1 m ON c.cluster = m.cluster)
SELECT CAST(cluster AS INTEGER) AS cluster, mx AS x, my AS y FROM m1
