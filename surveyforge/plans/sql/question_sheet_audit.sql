SELECT row_pos, row_pos + 1 AS q_number,
       CAST(length(question) - length(replace(question, '?', '')) AS INTEGER) AS n_marks,
       question <> regexp_replace(question, '^\s+|\s+$', '', 'g') AS padded,
       CASE WHEN strpos(question, '?') = 0 THEN 'no_mark'
            WHEN strpos(question, '?') = length(question) THEN 'short_only'
            ELSE 'ok' END AS status
FROM survey_questions
