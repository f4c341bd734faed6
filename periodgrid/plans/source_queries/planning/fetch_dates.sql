-- The finance team's reporting days.
SELECT
    date_value, year, month, day, day_name, month_name,
    week_number, financial_year, financial_week, mtd, fytd
FROM {calendar}
