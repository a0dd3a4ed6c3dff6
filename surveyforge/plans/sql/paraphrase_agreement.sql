WITH p AS (SELECT epoch, row_pos,
                  avg(CASE WHEN variant = 0 THEN z1 - z0 END) AS m0,
                  avg(CASE WHEN variant = 1 THEN z1 - z0 END) AS m1
           FROM @_usable_scores@ u GROUP BY epoch, row_pos)
SELECT epoch, count(*) AS n_pairs,
       sum(CASE WHEN (m0 > 0) = (m1 > 0) THEN 1 ELSE 0 END) AS n_agree,
       avg(CASE WHEN (m0 > 0) = (m1 > 0) THEN 1.0 ELSE 0.0 END) AS agree_share
FROM p WHERE m0 IS NOT NULL AND m1 IS NOT NULL
GROUP BY epoch
