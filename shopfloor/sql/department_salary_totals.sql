-- Total salary per department.
SELECT department, CAST(SUM(salary) AS BIGINT) AS dept_sal FROM employees GROUP BY department
