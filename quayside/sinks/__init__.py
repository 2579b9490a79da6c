"""Sinks: the outbound message table, landed Parquet/Avro datasets, quarantine."""
