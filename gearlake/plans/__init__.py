"""Batch jobs that load landed files through bronze, silver and gold into the warehouse."""
