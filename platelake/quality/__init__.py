"""Data quality checks for raw files, staged frames and lake tables. Each returns a DataFrame."""
