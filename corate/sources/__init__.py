"""Readers and writers for rating files, rating tables, messages and stored logs."""
