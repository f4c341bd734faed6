SELECT *
FROM {prior_fact}
WHERE strftime(date, '%m-%d') <> '02-29' OR (SELECT is_leap FROM {current_anchor_year})
