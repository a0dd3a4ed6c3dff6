WITH a AS (SELECT row_pos, min(phase) AS phase, min(user_id) AS user_id FROM survey_answers
           WHERE user_id IS NOT NULL GROUP BY row_pos),
s AS (SELECT u.epoch, u.split, a.phase, a.user_id, u.label,
             CASE WHEN u.z1 > u.z0 THEN 1 ELSE 0 END AS pred
      FROM @_usable_scores@ u JOIN a ON u.row_pos = a.row_pos),
r AS (SELECT epoch, split, phase, user_id, avg(label) AS l, avg(pred) AS p
      FROM s GROUP BY epoch, split, phase, user_id)
SELECT epoch, split, count(*) AS n_respondents,
       sum(CASE WHEN (p >= 0.5) = (l >= 0.5) THEN 1 ELSE 0 END) AS n_correct,
       avg(CASE WHEN (p >= 0.5) = (l >= 0.5) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM r GROUP BY epoch, split
