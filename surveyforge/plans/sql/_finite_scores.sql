SELECT *, logits[2] - logits[1] AS margin
FROM batch_scores
WHERE len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]) AND label IN (0, 1)
