"""Checks that explain why reported figures differ from the ledger."""
