"""Named jobs. Each takes ``(spark, tables)``, ``tables`` the folder holding the
operational tables as ``<name>.parquet``, and returns a DataFrame."""
