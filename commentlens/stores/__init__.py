"""Incrementally updated tables, each with its own merge strategy."""
