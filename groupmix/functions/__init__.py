"""Column expression helpers. The longer ones are written in Spark SQL and take column names."""
