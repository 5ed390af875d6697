"""Readers and writers: log files, input tables, the summary store and the dashboard."""
