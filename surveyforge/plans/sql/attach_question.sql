SELECT a.phase, a.row_pos, a.q_number, split_part(q.question, '?', 1) || '?' AS short_question
FROM survey_answers a LEFT JOIN survey_questions q ON a.q_number = q.row_pos + 1
