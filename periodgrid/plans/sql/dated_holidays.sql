SELECT
    CASE WHEN regexp_matches(date_value, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(date_value[:10] AS DATE) END AS date,
    date_value,
    public_holiday
FROM public_holidays
