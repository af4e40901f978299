"""Purchase lead-time forecasting: feature engineering, training and evaluation."""
