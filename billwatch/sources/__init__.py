"""Where the audit's inputs come from: Parquet tables and raw CSV export folders."""
