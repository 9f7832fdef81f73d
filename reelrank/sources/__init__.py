"""Readers and writers: input tables, CSV files, stored tables, run history and models."""
