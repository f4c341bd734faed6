SELECT
    financial_year, clinic_key, modality_key,
    sum(if(month(date) = 7, revenue, 0)) AS revenue_jul,
    sum(if(month(date) = 8, revenue, 0)) AS revenue_aug,
    sum(if(month(date) = 9, revenue, 0)) AS revenue_sep,
    sum(if(month(date) = 10, revenue, 0)) AS revenue_oct,
    sum(if(month(date) = 11, revenue, 0)) AS revenue_nov,
    sum(if(month(date) = 12, revenue, 0)) AS revenue_dec,
    sum(if(month(date) = 1, revenue, 0)) AS revenue_jan,
    sum(if(month(date) = 2, revenue, 0)) AS revenue_feb,
    sum(if(month(date) = 3, revenue, 0)) AS revenue_mar,
    sum(if(month(date) = 4, revenue, 0)) AS revenue_apr,
    sum(if(month(date) = 5, revenue, 0)) AS revenue_may,
    sum(if(month(date) = 6, revenue, 0)) AS revenue_jun,
    sum(revenue) AS revenue_total
FROM {service_lines}
WHERE jo_serial IS NOT NULL
GROUP BY ALL
