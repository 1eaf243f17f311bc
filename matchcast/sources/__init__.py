"""Readers and writers for Parquet tables, raw CSV deliveries, published outputs and mutable tables."""
