"""Inventory reports: stock movements, balances, valuation and availability."""
