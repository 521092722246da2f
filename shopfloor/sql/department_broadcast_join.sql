-- Accounts with their department names.
SELECT a.dept_id, a.customer_id, a.customer_name, d.dept_name
FROM dept_customers a JOIN departments d ON a.dept_id = d.dept_id
