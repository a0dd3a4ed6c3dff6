SELECT DISTINCT * FROM survey_answers
