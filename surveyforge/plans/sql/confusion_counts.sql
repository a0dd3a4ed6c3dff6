SELECT epoch, split,
       sum(CASE WHEN z1 > z0 AND label = 1 THEN 1 ELSE 0 END) AS tp,
       sum(CASE WHEN z1 > z0 AND label = 0 THEN 1 ELSE 0 END) AS fp,
       sum(CASE WHEN NOT z1 > z0 AND label = 0 THEN 1 ELSE 0 END) AS tn,
       sum(CASE WHEN NOT z1 > z0 AND label = 1 THEN 1 ELSE 0 END) AS fn
FROM @_usable_scores@ s
GROUP BY epoch, split
