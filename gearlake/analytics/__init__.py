"""Catalogue analytics: coverage, related parts and vehicles, and approximate aggregates."""
