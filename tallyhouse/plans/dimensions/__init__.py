"""Calendars, exchange rates, hierarchies and master data shared across reports."""
