SELECT q_number, count(*) AS n_rows, avg(length(answer)) AS mean_chars,
       CAST(max(length(answer)) AS INTEGER) AS max_chars
FROM (SELECT DISTINCT * FROM survey_answers) d
WHERE answer IS NOT NULL AND q_number IS NOT NULL
GROUP BY q_number
