SELECT phase, row_pos, mbti,
       CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 1, 1) = 'I' THEN 0 ELSE 1 END END AS label
FROM survey_answers
