WITH budgets AS (
    SELECT month, clinic_key, sum(budget_revenue) AS budget_revenue FROM {clinic_budget} GROUP BY ALL
), running AS (
    SELECT *, sum(revenue) OVER (PARTITION BY month, clinic_key ORDER BY jo_serial) >= budget_revenue AS reached
    FROM {clinic_lines}
    JOIN budgets USING (month, clinic_key)
    WHERE jo_serial IS NOT NULL AND budget_revenue > 0
), standings AS (
    SELECT month, clinic_key, budget_revenue, sum(revenue) AS revenue, min(jo_serial) FILTER (reached) AS reached_serial
    FROM running
    GROUP BY ALL
)
SELECT standings.*, jo_posted AS reached_at FROM standings LEFT JOIN account_journal ON jo_serial = reached_serial
