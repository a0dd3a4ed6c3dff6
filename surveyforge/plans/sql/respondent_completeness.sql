SELECT phase, user_id, count(*) AS n_rows,
       count(DISTINCT CASE WHEN q_number BETWEEN 1 AND (SELECT count(*) FROM survey_questions)
                            AND regexp_matches(answer, '\S') THEN q_number END) AS n_questions,
       (SELECT count(*) FROM survey_questions)
         - count(DISTINCT CASE WHEN q_number BETWEEN 1 AND (SELECT count(*) FROM survey_questions)
                                AND regexp_matches(answer, '\S') THEN q_number END) AS n_unanswered,
       sum(CASE WHEN q_number BETWEEN 1 AND (SELECT count(*) FROM survey_questions) THEN 0 ELSE 1 END)
         AS n_out_of_range,
       sum(CASE WHEN regexp_matches(answer, '\S') THEN 0 ELSE 1 END) AS n_missing_answer
FROM survey_answers
WHERE user_id IS NOT NULL
GROUP BY phase, user_id
