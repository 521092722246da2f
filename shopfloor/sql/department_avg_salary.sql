-- Mean salary per department.
SELECT department, AVG(salary) AS avg_sal FROM employees GROUP BY department
