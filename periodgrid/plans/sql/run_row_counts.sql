SELECT extract_name AS table_name, row_count FROM {extract_summary}
UNION ALL
SELECT 'snapshot', count(*) FROM {exact_snapshot}
