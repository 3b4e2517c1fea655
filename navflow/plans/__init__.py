"""End-to-end batch jobs, each a function of ``(spark, data_dir)``."""
