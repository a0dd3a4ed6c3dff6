WITH wrong AS (
  SELECT row_pos, variant, count(DISTINCT epoch) AS n_epochs, avg(abs(margin)) AS mean_margin
  FROM @_finite_scores@ GROUP BY row_pos, variant
  HAVING count(DISTINCT epoch) >= 2 AND NOT bool_or((margin > 0)::INT = label)),
answers AS (SELECT DISTINCT row_pos, phase, user_id, q_number, mbti, short_answer, answer, paraphrased_answer FROM survey_answers)
SELECT w.row_pos, w.variant, a.phase, a.user_id, a.q_number, a.mbti,
  split_part(q.question, '?', 1) || '? ' || a.short_answer || ', ' || CASE WHEN w.variant = 1 THEN a.paraphrased_answer ELSE a.answer END AS text,
  w.n_epochs, w.mean_margin
FROM wrong w LEFT JOIN answers a USING (row_pos) LEFT JOIN survey_questions q ON q.row_pos + 1 = a.q_number
