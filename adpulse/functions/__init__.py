"""Column expressions shared by the operators (pure ``pyspark.sql.functions``)."""
