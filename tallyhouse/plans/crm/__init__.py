"""Leads, opportunities, service cases and sales activities."""
