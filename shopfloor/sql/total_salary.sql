-- Total of all salaries.
SELECT CAST(SUM(salary) AS BIGINT) AS total_sal FROM employees
