"""Readers and writers: the posts export, CSV folders, the Parquet warehouse and JDBC."""
