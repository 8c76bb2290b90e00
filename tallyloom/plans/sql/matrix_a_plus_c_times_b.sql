-- (A + C) x B.
WITH a AS (SELECT row_id, col_id, SUM(CAST(value AS BIGINT)) AS v FROM matrix_cells
           WHERE matrix_name IN ('a', 'c') AND value IS NOT NULL GROUP BY 1, 2),
b AS (SELECT row_id, col_id, SUM(CAST(value AS BIGINT)) AS v FROM matrix_cells
      WHERE matrix_name = 'b' AND value IS NOT NULL GROUP BY 1, 2)
SELECT a.row_id, b.col_id, CAST(SUM(a.v * b.v) AS BIGINT) AS value FROM a JOIN b ON a.col_id = b.row_id
GROUP BY 1, 2
