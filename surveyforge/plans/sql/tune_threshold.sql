-- Every train margin of an epoch is tried as the threshold.
WITH rows AS (SELECT * FROM @_finite_scores@),
counts AS (SELECT epoch, margin, sum(label) AS pos, sum(1 - label) AS neg FROM rows WHERE split = 'train' GROUP BY ALL),
swept AS (
  SELECT epoch, margin, sum(pos) OVER (PARTITION BY epoch ORDER BY margin) AS pos_to, sum(neg) OVER (PARTITION BY epoch ORDER BY margin) AS neg_to,
         sum(pos) OVER (PARTITION BY epoch) AS all_pos, sum(neg) OVER (PARTITION BY epoch) AS all_neg
  FROM counts),
chosen AS (
  SELECT epoch, margin AS threshold FROM swept WHERE all_pos > 0 AND all_neg > 0
  QUALIFY row_number() OVER (PARTITION BY epoch ORDER BY (all_pos - pos_to) * all_neg + neg_to * all_pos DESC, margin) = 1),
marked AS (SELECT r.*, threshold, margin > threshold AS above FROM rows r LEFT JOIN chosen USING (epoch))
SELECT epoch, any_value(threshold) AS threshold,
  (avg(above::INT) FILTER (split = 'train' AND label = 1) + avg((NOT above)::INT) FILTER (split = 'train' AND label = 0)) / 2 AS train_balanced,
  (avg(above::INT) FILTER (split = 'test' AND label = 1) + avg((NOT above)::INT) FILTER (split = 'test' AND label = 0)) / 2 AS test_balanced,
  (avg((margin > 0)::INT) FILTER (split = 'test' AND label = 1) + avg((margin <= 0)::INT) FILTER (split = 'test' AND label = 0)) / 2 AS test_default
FROM marked GROUP BY epoch
