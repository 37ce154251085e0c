"""Readers and writers for input tables, trace archives and job-managed stores."""
