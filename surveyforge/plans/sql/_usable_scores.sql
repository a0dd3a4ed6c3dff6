-- Score rows whose logits hold no NaN, with the two logits named.
SELECT batch_id, epoch, split, row_pos, variant, label,
       logits[1] AS z0, logits[2] AS z1
FROM batch_scores
WHERE NOT isnan(logits[1]) AND NOT isnan(logits[2])
