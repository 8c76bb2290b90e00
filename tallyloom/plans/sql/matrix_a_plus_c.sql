-- A + C over matrices 'a' and 'c'.
SELECT row_id, col_id, CAST(SUM(value) AS BIGINT) AS value FROM matrix_cells WHERE matrix_name IN ('a', 'c')
GROUP BY 1, 2
