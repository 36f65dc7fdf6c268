"""Writers for text reports, CSV files and Parquet tables."""
