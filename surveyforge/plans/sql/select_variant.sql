SELECT row_pos, phase, source_file, user_id, q_number, short_answer,
       paraphrased_answer AS answer, mbti, submitted_at, loaded_at
FROM survey_answers
