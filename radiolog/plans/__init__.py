"""The named jobs. Each takes ``(spark, root, ...)`` where ``root`` is a data root
holding the tables (see :mod:`radiolog.sources`) and returns a DataFrame."""
