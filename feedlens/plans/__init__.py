"""Runnable jobs: each reads the tables from a data folder, applies the
operators with the run's parameters, and returns (or writes) the result."""
