"""Whole jobs: loads with a run ledger, resumes, sinks and the named report queries."""
