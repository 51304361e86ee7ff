"""Relational building blocks: joins, aggregates, windows and rankings."""
