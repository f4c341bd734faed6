SELECT date_value AS date FROM calendar
UNION ALL
SELECT date FROM {current_fact}
UNION ALL
SELECT CAST(date + INTERVAL 1 YEAR AS DATE) FROM {prior_after_leap_rule}
