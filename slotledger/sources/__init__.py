"""Typed table scans, declared schemas and snapshot writes."""
