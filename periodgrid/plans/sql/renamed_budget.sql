SELECT date, clinic, modality, budget_exams_amount AS budget_exams, budget_revenue_amount AS budget_revenue
FROM budget
