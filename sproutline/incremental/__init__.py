"""Batch merges that apply incremental updates to stored tables."""
