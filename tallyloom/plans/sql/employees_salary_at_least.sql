-- Employees with salary at least 3,500,000.
SELECT emp_id, dept_id, salary, emp_info FROM employees WHERE salary >= 3500000
