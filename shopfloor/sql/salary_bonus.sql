-- A 10% bonus and the total it builds.
SELECT *, salary * 0.1::DOUBLE AS bonus, salary + salary * 0.1::DOUBLE AS total_sal FROM employees
