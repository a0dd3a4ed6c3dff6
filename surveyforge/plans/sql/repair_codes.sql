WITH rows AS (
  SELECT DISTINCT phase, row_pos, user_id, mbti,
    left(upper(regexp_replace(mbti, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), 4) AS spelled
  FROM survey_answers),
clean AS (SELECT *, CASE WHEN regexp_full_match(spelled, '[EI][SN][TF][JP]') THEN spelled END AS own FROM rows),
counts AS (SELECT phase, user_id, own, count(*) AS n FROM clean WHERE own IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
tops AS (SELECT phase, user_id, own FROM counts QUALIFY rank() OVER (PARTITION BY phase, user_id ORDER BY n DESC) = 1),
main AS (SELECT phase, user_id, any_value(own) AS main_code FROM tops GROUP BY phase, user_id HAVING count(*) = 1)
SELECT c.phase, c.row_pos, c.user_id, c.mbti, coalesce(own, main_code) AS code,
  CASE WHEN own = c.mbti THEN 'kept' WHEN own IS NOT NULL THEN 'respelled' WHEN main_code IS NOT NULL THEN 'filled' ELSE 'missing' END AS action
FROM clean c LEFT JOIN main m ON m.phase = c.phase AND m.user_id = c.user_id
