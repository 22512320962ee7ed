"""Atomic, validated table publishing in dependency order."""
