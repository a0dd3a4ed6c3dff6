SELECT answer, count(DISTINCT (phase, user_id)) AS n_respondents, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM survey_answers) d
WHERE answer IS NOT NULL AND user_id IS NOT NULL
GROUP BY answer
HAVING count(DISTINCT (phase, user_id)) >= 2
