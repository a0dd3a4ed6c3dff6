SELECT split,
       CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 1, 1) = 'I' THEN 0 ELSE 1 END END AS label,
       count(*) AS n_rows
FROM @prepare_corpus@ c
GROUP BY 1, 2
