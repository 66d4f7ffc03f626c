"""Machine learning models trained on the service's logs and applied with Spark."""
