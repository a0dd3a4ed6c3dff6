SELECT row_pos, row_number() OVER (ORDER BY row_pos) AS q_number, question
FROM survey_questions
