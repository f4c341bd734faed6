"""Management reports comparing revenue and exams with budget and prior periods."""
