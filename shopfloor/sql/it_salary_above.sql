-- IT employees earning more than 60000.
SELECT * FROM employees WHERE salary > 60000 AND department = 'IT'
