-- Cell-wise sums over every matrix cell.
SELECT row_id, col_id, CAST(SUM(value) AS BIGINT) AS value_sum FROM matrix_cells GROUP BY 1, 2
