"""Machine learning models trained on posts and time series."""
