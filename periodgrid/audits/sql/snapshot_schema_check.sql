WITH limits (column_name, max_length) AS (
    VALUES
        ('date', NULL), ('day_name', 10), ('month_name', 10), ('financial_year', 50),
        ('clinic_key', 10), ('clinic', 100), ('clinic_description', 100),
        ('modality_key', 10), ('modality', 100), ('modality_description', 100), ('public_holiday', 50)
), lengths AS (
    SELECT column_name, length(text) AS characters, count(*) AS n
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {comparison_snapshot})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name, max_length,
    CAST(coalesce(sum(n) FILTER (characters IS NULL), 0) AS BIGINT) AS null_rows,
    CAST(if(max_length IS NULL, null_rows, coalesce(sum(n) FILTER (characters > max_length), 0)) AS BIGINT) AS bad_rows,
    max(characters) FILTER (max_length IS NOT NULL) AS longest
FROM limits
LEFT JOIN lengths USING (column_name)
GROUP BY column_name, max_length
