SELECT row_pos, row_pos + 1 AS q_number,
       split_part(question, '?', 1) || '?' AS short_question,
       CASE WHEN strpos(question, '?') = 0 THEN NULL ELSE split_part(question, '?', 2) END
         AS descriptive_question
FROM survey_questions
