"""Structured Streaming jobs that incrementally update tables as source files arrive.

Billing can lag a visit by months and financial records must not be dropped, so no job sets a watermark.
Results do not depend on batch boundaries, arrival order or restarts. Each job stores its checkpoint
and its tables in its ``target`` directory, and resumes when restarted with the same directory.

A procedure or journal line is buffered until its transaction, case and exam have arrived. Other lookup
tables are read as of job startup. All of them are scanned in every micro-batch. For large datasets,
prefer an ``availableNow`` run every few minutes to polling every few seconds.
"""
