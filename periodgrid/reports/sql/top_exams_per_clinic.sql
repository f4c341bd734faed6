WITH earnings AS (
    SELECT financial_year, clinic_key, ex_serial, ex_description, sum(revenue) AS revenue
    FROM {clinic_lines} WHERE jo_serial IS NOT NULL GROUP BY ALL
)
SELECT
    financial_year, clinic_key, row_number() OVER best AS place, ex_serial, ex_description, revenue,
    CASE
        WHEN sum(revenue) OVER whole > 0 THEN CAST(sum(revenue) OVER best AS DOUBLE) / sum(revenue) OVER whole
    END AS cumulative_share
FROM earnings
WINDOW
    whole AS (PARTITION BY financial_year, clinic_key),
    best AS (PARTITION BY financial_year, clinic_key ORDER BY revenue DESC, ex_serial)
QUALIFY place <= 10
