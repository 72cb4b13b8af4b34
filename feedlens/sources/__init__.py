"""Readers for the event logs and the tables the jobs keep."""
