"""Whole jobs built from the operators, and one function per query taking ``(spark, tables_dir)``."""
