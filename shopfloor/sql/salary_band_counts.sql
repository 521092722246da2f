-- Headcount per department and salary band.
SELECT department, CASE WHEN salary >= 70000 THEN 'High' WHEN salary >= 55000 THEN 'Medium' WHEN salary < 55000 THEN 'Low' ELSE 'NA' END AS salary_level, COUNT(*) AS emp_count FROM employees GROUP BY 1, 2
