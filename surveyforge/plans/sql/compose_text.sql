SELECT a.phase, a.row_pos,
       split_part(q.question, '?', 1) || '?' || ' ' || a.short_answer || ', ' || a.answer AS text
FROM survey_answers a LEFT JOIN survey_questions q ON a.q_number = q.row_pos + 1
