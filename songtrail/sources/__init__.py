"""Readers and writers: the given tables, the feed config, the raw zone."""
