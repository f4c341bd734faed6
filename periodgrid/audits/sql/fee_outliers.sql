WITH charges AS (
    SELECT jo_serial, jo_ref_key, year(jo_posted) + CAST(month(jo_posted) >= 7 AS INTEGER) AS financial_year, jo_amount
    FROM account_journal
    WHERE jo_amount > 0
), usual AS (
    SELECT jo_ref_key, financial_year, list_sort(list(jo_amount))[(count(*) + 1) // 2] AS median_amount
    FROM charges
    GROUP BY jo_ref_key, financial_year
    HAVING count(*) >= 20
)
SELECT * FROM charges JOIN usual USING (jo_ref_key, financial_year) WHERE jo_amount > 5 * median_amount
