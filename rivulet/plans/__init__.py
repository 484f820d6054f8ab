"""Ready-made jobs over the project tables, each a function ``(spark, data_dir)``."""
