-- Students per grade.
SELECT "Result", COUNT(DISTINCT student) AS student_count FROM (
    SELECT student, CASE WHEN avg_marks > 70 THEN 'Distn' WHEN avg_marks > 60 THEN 'pass' WHEN avg_marks < 60 THEN 'Fail' END AS "Result"
    FROM (SELECT student, AVG(marks) AS avg_marks FROM marks GROUP BY student)
) GROUP BY "Result"
