SELECT epoch, split, count(*) AS n_rows,
       avg(CASE WHEN (CASE WHEN z1 > z0 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(ln(exp(z0) + exp(z1)) - CASE WHEN label = 1 THEN z1 ELSE z0 END) AS loss
FROM @_usable_scores@ s
GROUP BY epoch, split
