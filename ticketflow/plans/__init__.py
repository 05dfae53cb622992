"""Whole jobs: the triage pass, its storage, the daily selection job and the ledger jobs."""
