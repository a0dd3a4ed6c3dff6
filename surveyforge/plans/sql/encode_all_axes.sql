SELECT phase, row_pos, mbti,
       CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 1, 1) = 'I' THEN 0 ELSE 1 END END AS ie,
       CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 2, 1) = 'S' THEN 0 ELSE 1 END END AS sn,
       CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 3, 1) = 'T' THEN 0 ELSE 1 END END AS tf,
       CASE WHEN length(mbti) >= 4 THEN CASE WHEN substr(mbti, 4, 1) = 'J' THEN 0 ELSE 1 END END AS jp
FROM survey_answers
