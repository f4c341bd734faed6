WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, jo_posted) - to_hours(unnest([0, 6, 12, 18])) AS window_start, *
    FROM account_journal
    JOIN {typed_exams} ON ex_serial = jo_ref_key
    WHERE jo_posted IS NOT NULL AND modality_key IS NOT NULL
)
SELECT
    window_start, modality_key, count(*) AS line_count,
    sum(if(jo_amount > 0, jo_amount, 0)) AS charges, sum(if(jo_amount < 0, jo_amount, 0)) AS credits
FROM windowed
GROUP BY ALL
