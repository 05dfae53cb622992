"""Continuous jobs: triage candidates as they arrive, and keep ledger counts up to date."""
