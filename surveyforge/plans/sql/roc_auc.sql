-- Brute force over all (label-1, label-0) pairs of a group.
WITH s AS (SELECT epoch, split, label, z1 AS score FROM @_usable_scores@ u),
c AS (SELECT epoch, split, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_neg
      FROM s GROUP BY epoch, split),
p AS (SELECT a.epoch, a.split,
             sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
      FROM s a JOIN s b ON a.epoch = b.epoch AND a.split = b.split AND a.label = 1 AND b.label = 0
      GROUP BY a.epoch, a.split)
SELECT c.epoch, c.split, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN p.wins / (c.n_pos * c.n_neg) END AS auc
FROM c LEFT JOIN p ON c.epoch = p.epoch AND c.split = p.split
