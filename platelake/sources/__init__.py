"""Readers and writers for the raw, staging and lake zones."""
