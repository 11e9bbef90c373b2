"""End-to-end jobs. Every public job takes ``(spark, tables_dir)``, where
``tables_dir`` is a folder of Parquet tables (``post_export.parquet`` and the
stored warehouse tables ``loaded_*.parquet``), and returns a DataFrame."""
