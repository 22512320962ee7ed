"""Model training jobs."""
