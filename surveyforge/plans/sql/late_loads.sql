SELECT source_file, count(*) AS n_rows,
       sum(CASE WHEN epoch_us(loaded_at) - epoch_us(submitted_at) > 86400000000 THEN 1 ELSE 0 END) AS n_late,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT)) AS max_delay_s
FROM (SELECT DISTINCT * FROM survey_answers) d
GROUP BY source_file
