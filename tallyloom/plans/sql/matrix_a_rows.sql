-- Each row of matrix 'a' as its cells ordered by column, then value with null first.
SELECT row_id, list({'col_id': col_id, 'value': value} ORDER BY col_id, value NULLS FIRST) AS cells
FROM matrix_cells WHERE matrix_name = 'a' GROUP BY row_id
