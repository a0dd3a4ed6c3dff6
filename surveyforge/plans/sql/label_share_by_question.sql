WITH c AS (
  SELECT q_number, split,
         CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 1, 1) = 'I' THEN 0 ELSE 1 END END AS label
  FROM @prepare_corpus@ p
)
SELECT q_number, split, count(*) AS n_rows, avg(label) AS share_one
FROM c WHERE label IS NOT NULL
GROUP BY q_number, split
