"""Batch jobs for building, incrementally loading and maintaining the lake."""
