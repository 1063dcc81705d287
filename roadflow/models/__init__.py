"""Models trained with Spark ML."""
