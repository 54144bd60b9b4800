"""Whole jobs over a folder of tables, each a function ``(spark, tables_dir) -> DataFrame``."""
