"""Sources: lake datasets (Parquet, Avro) and message tables or streams."""
