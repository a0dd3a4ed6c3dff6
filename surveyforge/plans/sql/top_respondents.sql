SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, phase, user_id) AS INTEGER) AS rank,
       phase, user_id, n_rows
FROM (SELECT phase, user_id, count(*) AS n_rows
      FROM (SELECT DISTINCT * FROM survey_answers) d
      WHERE user_id IS NOT NULL GROUP BY phase, user_id) s
ORDER BY n_rows DESC, phase, user_id
LIMIT 20
