"""Column expressions for timestamps, detection fields, JSON, plate text and bounding boxes."""
