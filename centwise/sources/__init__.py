"""Readers and writers: parquet tables, statement CSV files, ledger and registry stores."""
