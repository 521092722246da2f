-- Accounts joined to a literal three-row lookup.
SELECT a.dept_id, a.customer_id, a.customer_name, d.dept_name
FROM dept_customers a
JOIN (VALUES (101::BIGINT, 'IT'), (102::BIGINT, 'HR'), (103::BIGINT, 'Finance')) d(dept_id, dept_name)
  ON a.dept_id = d.dept_id
