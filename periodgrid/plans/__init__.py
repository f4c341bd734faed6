"""Core stages of the weekly pipeline: daily fact table, calendar, snapshot and snapshot refresh."""
