"""Structured Streaming versions of the load, pressing, check and goal-tally jobs."""
