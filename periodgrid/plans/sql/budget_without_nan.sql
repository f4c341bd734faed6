SELECT * REPLACE (if(isnan(budget_exams), NULL, budget_exams) AS budget_exams) FROM {renamed_budget}
