"""Multi-step jobs that combine operators and persist their results."""
