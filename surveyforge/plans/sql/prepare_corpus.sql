WITH last_row AS (
  SELECT phase, user_id AS last_id
  FROM (SELECT phase, user_id,
               row_number() OVER (PARTITION BY phase ORDER BY row_pos DESC) AS rn
        FROM survey_answers) t
  WHERE rn = 1
), aug AS (
  SELECT phase, 0 AS variant, row_pos, user_id, q_number, short_answer, answer, mbti
  FROM survey_answers
  UNION ALL
  SELECT a.phase, 1, a.row_pos, a.user_id + l.last_id, a.q_number, a.short_answer,
         a.paraphrased_answer, a.mbti
  FROM survey_answers a LEFT JOIN last_row l ON a.phase = l.phase
), composed AS (
  SELECT aug.*,
         split_part(q.question, '?', 1) || '?' || ' ' || aug.short_answer || ', ' || aug.answer AS text
  FROM aug LEFT JOIN survey_questions q ON aug.q_number = q.row_pos + 1
  WHERE aug.user_id IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY phase, user_id ORDER BY variant, row_pos) - 1 AS rk,
         first_value(variant) OVER (PARTITION BY phase, user_id ORDER BY variant, row_pos) AS fv,
         first_value(row_pos) OVER (PARTITION BY phase, user_id ORDER BY variant, row_pos) AS fr
  FROM composed
), split AS (
  SELECT *, CASE WHEN phase = 1 AND rk >= 40 THEN 'test' ELSE 'train' END AS split FROM ranked
)
SELECT phase, variant, row_pos, user_id, q_number, short_answer, answer, mbti, text, split,
       row_number() OVER (PARTITION BY split ORDER BY phase, fv, fr, variant, row_pos) - 1 AS row_index
FROM split
