"""Utilities for Spark sessions, scratch storage and running actions."""
