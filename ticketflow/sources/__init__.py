"""Readers: the input tables, the candidate list and its database source."""
