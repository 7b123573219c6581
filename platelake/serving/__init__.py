"""Filter-and-limit lookups on the lake, served individually or in batch from a request log."""
