SELECT phase, user_id, count(*) AS n_rows,
       sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS n_train,
       sum(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS n_test,
       count(DISTINCT variant) AS n_variants
FROM @prepare_corpus@ p
GROUP BY phase, user_id
