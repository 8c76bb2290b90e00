-- Cell sums numbered in bytewise order of 'row,col'.
WITH s AS (SELECT CAST(row_id AS VARCHAR) || ',' || CAST(col_id AS VARCHAR) AS cell_key,
                  CAST(SUM(value) AS BIGINT) AS value_sum FROM matrix_cells GROUP BY row_id, col_id)
SELECT cell_key, value_sum, row_number() OVER (ORDER BY cell_key) AS ordinal FROM s
