"""Readers for replicated tables, file drops, sharded exports and API payloads."""
