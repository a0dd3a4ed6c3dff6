-- Brute force over all (label-1, label-0) pairs of each epoch, split and question.
WITH q AS (SELECT row_pos, min(q_number) AS q_number FROM survey_answers
           WHERE q_number IS NOT NULL GROUP BY row_pos),
s AS (SELECT u.*, q.q_number FROM @_usable_scores@ u JOIN q ON u.row_pos = q.row_pos),
m AS (SELECT epoch, split, q_number, count(*) AS n_rows,
             avg(CASE WHEN (CASE WHEN z1 > z0 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(ln(exp(z0) + exp(z1)) - CASE WHEN label = 1 THEN z1 ELSE z0 END) AS loss,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_neg
      FROM s GROUP BY epoch, split, q_number),
p AS (SELECT a.epoch, a.split, a.q_number,
             sum(CASE WHEN a.z1 > b.z1 THEN 1.0 WHEN a.z1 = b.z1 THEN 0.5 ELSE 0.0 END) AS wins
      FROM s a JOIN s b ON a.epoch = b.epoch AND a.split = b.split AND a.q_number = b.q_number
                         AND a.label = 1 AND b.label = 0
      GROUP BY a.epoch, a.split, a.q_number)
SELECT m.epoch, m.split, m.q_number, m.n_rows, m.accuracy, m.loss,
       CASE WHEN m.n_pos > 0 AND m.n_neg > 0 THEN p.wins / (m.n_pos * m.n_neg) END AS auc
FROM m LEFT JOIN p ON m.epoch = p.epoch AND m.split = p.split AND m.q_number = p.q_number
