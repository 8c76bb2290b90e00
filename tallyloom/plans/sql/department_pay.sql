-- Headcount, payroll and median salary per trimmed department, each employee once.
WITH e AS (SELECT emp_id, any_value(dept_id) AS dept_id, any_value(salary) AS salary FROM employees GROUP BY emp_id)
SELECT regexp_replace(dept_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dept_id, COUNT(*) AS n_employees,
       CAST(SUM(salary) AS BIGINT) AS payroll, CAST(median(salary) AS DOUBLE) AS median_salary FROM e GROUP BY 1
