WITH span AS (
  SELECT phase, max(user_id) - min(user_id) + 1 AS off
  FROM survey_answers GROUP BY phase
)
SELECT a.phase, a.row_pos, a.user_id, a.user_id + s.off AS new_user_id
FROM survey_answers a LEFT JOIN span s ON a.phase = s.phase
