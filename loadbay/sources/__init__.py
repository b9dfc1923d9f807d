"""Readers for text exports, buckets of files, subscriptions, schema files and snapshots."""
