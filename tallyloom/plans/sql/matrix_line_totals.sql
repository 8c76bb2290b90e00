-- Sum of every row and every column of each matrix.
SELECT matrix_name, 'row' AS axis, row_id AS line_id, CAST(SUM(value) AS BIGINT) AS total FROM matrix_cells GROUP BY ALL
UNION ALL SELECT matrix_name, 'col', col_id, CAST(SUM(value) AS BIGINT) FROM matrix_cells GROUP BY ALL
