"""Explicit schemas for the input tables. Schema inference is not used."""

SCHEMAS = {
    # Clinical system: visits, their exams and billing.
    "case_event": "ce_serial bigint, ce_start timestamp_ntz, ce_site string, ce_patient bigint, ce_note string",
    "case_procedure": (
        "cx_serial bigint, cx_ce_serial bigint, cx_key bigint, cx_quantity bigint, cx_entered timestamp_ntz"
    ),
    "exams": "ex_serial bigint, ex_type string, ex_description string",
    "account_transact": (
        "at_serial bigint, at_source_key bigint, at_kind string, at_parent_serial bigint, "
        "at_created timestamp_ntz"
    ),
    "account_journal": (
        "jo_serial bigint, jo_at_serial bigint, jo_cx_serial bigint, jo_ref_key bigint, "
        "jo_amount decimal(18,2), jo_posted timestamp_ntz"
    ),
    "case_event_changes": (
        "change_id bigint, ce_serial bigint, change_kind string, changed_at timestamp_ntz, "
        "ce_start timestamp_ntz, ce_site string"
    ),
    "clinics": "sl_key string, clinic_short string, clinic_description string",
    "modalities": "sl_key string, modality_short string, modality_description string",
    # Planning system: reporting calendar, holidays and budget.
    "calendar": (
        "date_value date, year int, month int, day int, day_name string, month_name string, "
        "week_number int, financial_year string, financial_week int, mtd int, fytd int"
    ),
    "public_holidays": "date_value string, public_holiday string",
    "budget": (
        "date date, clinic string, modality string, budget_exams_amount double, "
        "budget_revenue_amount decimal(18,2)"
    ),
    "budget_revisions": (
        "revision_id bigint, submitted timestamp_ntz, date string, clinic string, modality string, "
        "budget_exams_amount string, budget_revenue_amount string"
    ),
    # Order tables: only the columns used by the order comparison.
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_type string",
}
