"""Input table readers and the versioned Parquet tables maintained by the batch and streaming jobs."""
