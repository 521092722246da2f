-- Mean mark, marks counted and distinct students per subject.
SELECT subject, AVG(marks) AS avg_marks, COUNT(marks) AS mark_count, COUNT(DISTINCT student) AS student_count
FROM marks GROUP BY subject
