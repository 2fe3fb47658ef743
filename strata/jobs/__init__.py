"""Runnable jobs: each takes a session and the folder holding the exports and returns the
result as a DataFrame (or writes tables and returns what it wrote). Reference SQL for DuckDB
sits beside the jobs as `.sql` files named for what they compute."""
