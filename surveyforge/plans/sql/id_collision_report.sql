WITH last_row AS (
  SELECT phase, user_id AS last_id
  FROM (SELECT phase, user_id,
               row_number() OVER (PARTITION BY phase ORDER BY row_pos DESC) AS rn
        FROM survey_answers) t
  WHERE rn = 1
), aug AS (
  SELECT phase, user_id, 0 AS variant FROM survey_answers
  UNION ALL
  SELECT a.phase, a.user_id + l.last_id, 1 FROM survey_answers a LEFT JOIN last_row l ON a.phase = l.phase
)
SELECT phase, user_id,
       sum(CASE WHEN variant = 0 THEN 1 ELSE 0 END) AS n_original,
       sum(CASE WHEN variant = 1 THEN 1 ELSE 0 END) AS n_paraphrase
FROM aug WHERE user_id IS NOT NULL
GROUP BY phase, user_id
HAVING sum(CASE WHEN variant = 0 THEN 1 ELSE 0 END) > 0
   AND sum(CASE WHEN variant = 1 THEN 1 ELSE 0 END) > 0
