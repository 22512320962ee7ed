"""Write Parquet tables atomically so that readers never see a partial write."""
