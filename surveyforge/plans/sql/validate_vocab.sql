WITH specials(token, token_id) AS (
    VALUES ('[PAD]', 0), ('[UNK]', 1), ('[CLS]', 2), ('[SEP]', 3), ('[MASK]', 4)),
n AS (SELECT count(*) AS n FROM token_vocab),
per_id AS (SELECT token_id, count(*) AS k FROM token_vocab GROUP BY token_id),
per_token AS (SELECT token, count(*) AS k FROM token_vocab GROUP BY token),
bad AS (
    SELECT 'special_ids' AS rule,
           (SELECT count(*) FROM specials s
            WHERE NOT EXISTS (SELECT 1 FROM token_vocab v WHERE v.token = s.token AND v.token_id = s.token_id)) AS n_bad
    UNION ALL
    SELECT 'dense_ids', coalesce(sum(CASE WHEN token_id >= 0 AND token_id < (SELECT n FROM n) THEN k - 1 ELSE k END), 0)
    FROM per_id
    UNION ALL
    SELECT 'unique_tokens', coalesce(sum(k - 1), 0) FROM per_token)
SELECT rule, n_bad = 0 AS passed, CAST(n_bad AS BIGINT) AS n_bad FROM bad
