SELECT batch_id, epoch, split, row_pos, variant, label, logits,
       CASE WHEN len(logits) IS DISTINCT FROM 2 THEN 'logits_size'
            WHEN isnan(logits[1]) OR isnan(logits[2]) THEN 'logits_nan'
            WHEN label IS NULL OR label NOT IN (0, 1) THEN 'label_invalid' END AS reason
FROM batch_scores
