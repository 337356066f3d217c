"""Machine learning models and forecasts trained on warehouse history."""
