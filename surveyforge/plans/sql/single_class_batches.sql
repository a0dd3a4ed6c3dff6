SELECT epoch, split, batch_id, count(*) AS n_rows, min(label) AS label
FROM @_usable_scores@ s
GROUP BY epoch, split, batch_id
HAVING min(label) = max(label)
