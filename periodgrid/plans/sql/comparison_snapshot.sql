SELECT * REPLACE (
    CAST(budget_revenue AS DOUBLE) AS budget_revenue,
    CAST(revenue AS DOUBLE) AS revenue,
    CAST(revenue_prior AS DOUBLE) AS revenue_prior
)
FROM {exact_snapshot}
