SELECT phase, n_rows, count(*) AS n_respondents, n_rows <= 40 AS no_test
FROM (SELECT phase, user_id, count(*) AS n_rows FROM survey_answers
      WHERE user_id IS NOT NULL GROUP BY phase, user_id) s
GROUP BY phase, n_rows
