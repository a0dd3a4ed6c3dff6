WITH last_row AS (
  SELECT phase, user_id AS last_id
  FROM (SELECT phase, user_id,
               row_number() OVER (PARTITION BY phase ORDER BY row_pos DESC) AS rn
        FROM survey_answers) t
  WHERE rn = 1
)
SELECT row_pos, phase, source_file, user_id, q_number, short_answer, answer, mbti,
       submitted_at, loaded_at, 0 AS variant
FROM survey_answers
UNION ALL
SELECT a.row_pos, a.phase, a.source_file, a.user_id + l.last_id, a.q_number, a.short_answer,
       a.paraphrased_answer, a.mbti, a.submitted_at, a.loaded_at, 1
FROM survey_answers a LEFT JOIN last_row l ON a.phase = l.phase
