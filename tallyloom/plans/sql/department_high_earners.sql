-- Employees earning at least 3,500,000 per trimmed department.
SELECT regexp_replace(dept_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dept_id, COUNT(*) AS n FROM employees WHERE salary >= 3500000 GROUP BY 1
