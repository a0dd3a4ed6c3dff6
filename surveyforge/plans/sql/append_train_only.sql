SELECT phase, row_pos, user_id,
       CASE WHEN phase = 2 THEN 'train'
            WHEN row_number() OVER (PARTITION BY phase, user_id ORDER BY row_pos) <= 40 THEN 'train'
            ELSE 'test' END AS split
FROM survey_answers
WHERE user_id IS NOT NULL
