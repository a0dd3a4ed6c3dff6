WITH last_row AS (
  SELECT phase, user_id AS last_id
  FROM (SELECT phase, user_id,
               row_number() OVER (PARTITION BY phase ORDER BY row_pos DESC) AS rn
        FROM survey_answers) t
  WHERE rn = 1
)
SELECT a.phase, a.row_pos, a.user_id, a.user_id + l.last_id AS new_user_id
FROM survey_answers a LEFT JOIN last_row l ON a.phase = l.phase
