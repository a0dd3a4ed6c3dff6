SELECT phase, user_id, count(DISTINCT mbti) AS n_codes, count(*) AS n_rows,
       sum(CASE WHEN mbti IS NULL THEN 1 ELSE 0 END) AS n_null_codes
FROM survey_answers
WHERE user_id IS NOT NULL
GROUP BY phase, user_id
HAVING count(DISTINCT mbti) >= 2
