"""Purchase order and vendor reporting."""
