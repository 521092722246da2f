-- Employees in IT or Finance.
SELECT * FROM employees WHERE department = 'IT' OR department = 'Finance'
