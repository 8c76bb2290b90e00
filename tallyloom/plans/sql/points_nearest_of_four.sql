-- Points assigned to the nearest of four fixed centres.
WITH p0 AS (SELECT row_number() OVER () AS pid, point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL), c AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 100.0, 0.0), (2, 0.0, 100.0), (3, 100.0, 100.0)) v(cluster, cx, cy))
SELECT point_id, x, y, CAST(cluster AS INTEGER) AS cluster FROM (SELECT p.*, c.cluster, row_number() OVER (PARTITION BY p.pid ORDER BY
      sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cluster) AS rn
   FROM p0 p, c c) WHERE rn = 1
