WITH rows AS (
  SELECT *, EXISTS (SELECT 1 FROM batch_scores t WHERE t.split = 'train' AND t.epoch = s.epoch AND t.row_pos = s.row_pos) AS seen
  FROM @_finite_scores@ s WHERE split = 'test'),
ranked AS (SELECT epoch, seen, label, (logits[2] > logits[1])::INT = label AS correct,
                  rank() OVER same + (count(*) OVER (PARTITION BY epoch, seen, logits[2]) - 1) / 2.0 AS place
           FROM rows WINDOW same AS (PARTITION BY epoch, seen ORDER BY logits[2]))
SELECT epoch, seen, count(*) AS n_rows, avg(correct::INT) AS accuracy,
  CASE WHEN min(label) < max(label) THEN
    (sum(place) FILTER (label = 1) - sum(label) * (sum(label) + 1) / 2.0) / (sum(label)::DOUBLE * sum(1 - label)) END AS auc
FROM ranked GROUP BY epoch, seen
