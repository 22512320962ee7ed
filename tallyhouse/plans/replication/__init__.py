"""Incremental replication of ERP and CRM tables."""
