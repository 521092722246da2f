-- Salary band per employee.
SELECT *, CASE WHEN salary >= 70000 THEN 'High' WHEN salary >= 55000 THEN 'Medium' WHEN salary < 55000 THEN 'Low' ELSE 'NA' END AS salary_level FROM employees
