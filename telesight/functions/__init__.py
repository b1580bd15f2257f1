"""Shared column expressions and business constants."""
