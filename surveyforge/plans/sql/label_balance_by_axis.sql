WITH c AS (
  SELECT split,
         CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 1, 1) = 'I' THEN 0 ELSE 1 END END AS ie,
         CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 2, 1) = 'S' THEN 0 ELSE 1 END END AS sn,
         CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 3, 1) = 'T' THEN 0 ELSE 1 END END AS tf,
         CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 4, 1) = 'J' THEN 0 ELSE 1 END END AS jp
  FROM @prepare_corpus@ p
), s AS (
  SELECT split, 'ie' AS axis, ie AS v FROM c UNION ALL
  SELECT split, 'sn', sn FROM c UNION ALL
  SELECT split, 'tf', tf FROM c UNION ALL
  SELECT split, 'jp', jp FROM c
)
SELECT split, axis,
       sum(CASE WHEN v = 0 THEN 1 ELSE 0 END) AS n_zero,
       sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS n_one,
       sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_null
FROM s GROUP BY split, axis
