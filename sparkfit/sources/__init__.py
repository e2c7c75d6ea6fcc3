"""Readers for tables, raw CSV manifests and image collections."""
