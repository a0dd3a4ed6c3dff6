SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY phase, row_pos ORDER BY loaded_at DESC) AS rn
      FROM survey_answers) s
WHERE rn = 1
