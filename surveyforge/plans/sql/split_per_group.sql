SELECT row_pos, user_id,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY row_pos) <= 40
            THEN 'train' ELSE 'test' END AS split
FROM survey_answers
WHERE phase = 1 AND user_id IS NOT NULL
