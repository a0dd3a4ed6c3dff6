-- Brute force over all (label-1, label-0) pairs of a mini-batch.
WITH s AS (SELECT * FROM @_usable_scores@ u),
m AS (SELECT epoch, split, batch_id, count(*) AS n_rows,
             avg(ln(exp(z0) + exp(z1)) - CASE WHEN label = 1 THEN z1 ELSE z0 END) AS loss,
             avg(CASE WHEN (CASE WHEN z1 > z0 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_neg
      FROM s GROUP BY epoch, split, batch_id),
p AS (SELECT a.epoch, a.split, a.batch_id,
             sum(CASE WHEN a.z1 > b.z1 THEN 1.0 WHEN a.z1 = b.z1 THEN 0.5 ELSE 0.0 END) AS wins
      FROM s a JOIN s b ON a.epoch = b.epoch AND a.split = b.split AND a.batch_id = b.batch_id
                         AND a.label = 1 AND b.label = 0
      GROUP BY a.epoch, a.split, a.batch_id)
SELECT m.epoch, m.split, m.batch_id, m.n_rows, m.loss, m.accuracy,
       CASE WHEN m.n_pos > 0 AND m.n_neg > 0 THEN p.wins / (m.n_pos * m.n_neg) END AS auc
FROM m LEFT JOIN p ON m.epoch = p.epoch AND m.split = p.split AND m.batch_id = p.batch_id
