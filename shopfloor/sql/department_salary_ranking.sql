-- Headcount, total, mean and maximum salary per department.
SELECT department, COUNT(*) AS emp_count, CAST(SUM(salary) AS BIGINT) AS total_sal,
       AVG(salary) AS avg_sal, MAX(salary) AS max_sal
FROM employees GROUP BY department
