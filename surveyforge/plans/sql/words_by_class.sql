WITH rows AS (
  SELECT DISTINCT r.phase, r.user_id, r.code LIKE 'I%' AS introvert, a.answer
  FROM @repair_codes@ r JOIN survey_answers a ON a.phase = r.phase AND a.row_pos = r.row_pos
  WHERE r.user_id IS NOT NULL AND r.code IS NOT NULL AND a.answer IS NOT NULL),
people AS (SELECT count(DISTINCT (phase, user_id)) FILTER (introvert) AS i, count(DISTINCT (phase, user_id)) FILTER (NOT introvert) AS e FROM rows),
used AS (SELECT DISTINCT phase, user_id, introvert, unnest(regexp_extract_all(lower(answer), '[\p{L}\p{Nd}]+')) AS word FROM rows),
counts AS (SELECT word, count(*) FILTER (introvert) AS n_introverts, count(*) FILTER (NOT introvert) AS n_extraverts FROM used GROUP BY word)
SELECT word, n_introverts, n_extraverts, ((n_introverts + 1) / (i + 2)) / ((n_extraverts + 1) / (e + 2)) AS ratio FROM counts, people
