"""Named queries. Every function takes ``(spark, data_dir, **params)``, reads
the tables it needs from ``data_dir`` and returns a DataFrame."""
