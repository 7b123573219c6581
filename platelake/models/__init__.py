"""Models trained on the logs and on manually reviewed plate reads."""
