"""Readers and writers: tables, raw CSV, extract files, snapshots, databases."""
