"""Reading and writing tables: Parquet folders, raw CSV deliveries and CSV exports."""
