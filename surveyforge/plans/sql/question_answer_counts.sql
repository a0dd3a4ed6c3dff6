SELECT phase, q_number, count(*) AS n_rows, count(DISTINCT user_id) AS n_respondents,
       sum(CASE WHEN answer IS NULL THEN 1 ELSE 0 END) AS n_missing_answer
FROM survey_answers
GROUP BY phase, q_number
