WITH k AS (
  SELECT phase, row_pos, user_id,
         min(row_pos) OVER (PARTITION BY phase, user_id) AS first_pos
  FROM survey_answers WHERE user_id IS NOT NULL
)
SELECT phase, row_number() OVER (PARTITION BY phase ORDER BY first_pos, row_pos) - 1 AS row_index,
       row_pos, user_id
FROM k
