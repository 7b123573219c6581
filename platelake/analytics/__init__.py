"""Dashboard metrics: traffic, vehicle mix and recognizer confidence."""
