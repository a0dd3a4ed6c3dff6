WITH d AS (SELECT DISTINCT * FROM survey_answers),
w AS (SELECT phase, row_pos, answer, paraphrased_answer,
             list_distinct(regexp_extract_all(lower(answer), '[\p{L}\p{N}]+')) AS wa,
             list_distinct(regexp_extract_all(lower(paraphrased_answer), '[\p{L}\p{N}]+')) AS wp
      FROM d
      WHERE answer IS NOT NULL AND paraphrased_answer IS NOT NULL
        AND answer <> '' AND paraphrased_answer <> '')
SELECT phase, row_pos,
       CASE WHEN len(list_distinct(list_concat(wa, wp))) > 0
            THEN len(list_intersect(wa, wp)) / len(list_distinct(list_concat(wa, wp))) END AS jaccard,
       paraphrased_answer = answer AS identical
FROM w
