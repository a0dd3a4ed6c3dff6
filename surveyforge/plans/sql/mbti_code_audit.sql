SELECT mbti, count(*) AS n_rows,
       count(DISTINCT CASE WHEN user_id IS NOT NULL THEN (phase, user_id) END) AS n_respondents,
       CASE WHEN regexp_full_match(mbti, '[EI][SN][TF][JP]') THEN 'valid'
            WHEN regexp_full_match(substr(upper(trim(mbti)), 1, 4), '[EI][SN][TF][JP]') THEN 'fixable'
            ELSE 'invalid' END AS status
FROM survey_answers
GROUP BY mbti
