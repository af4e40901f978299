"""Feature engineering, training, scoring and evaluation for the lead-time model."""
