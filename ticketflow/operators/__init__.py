"""DataFrame operators of the triage job: routing, lookups, actions, snapshots and reports."""
