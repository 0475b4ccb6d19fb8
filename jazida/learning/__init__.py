"""Models of customer behaviour, trained with Spark ML."""
