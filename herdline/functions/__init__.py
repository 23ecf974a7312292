"""Column expression helpers. Each function builds a Column from other columns without triggering a Spark job."""
