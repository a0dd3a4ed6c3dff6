SELECT batch_id, epoch, split, row_pos, variant, label,
       CASE WHEN isnan(logits[1]) OR isnan(logits[2]) THEN NULL
            WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS prediction,
       CASE WHEN isnan(logits[1]) OR isnan(logits[2]) THEN NULL
            ELSE (CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END) = label END AS correct
FROM batch_scores
