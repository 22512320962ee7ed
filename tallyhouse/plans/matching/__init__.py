"""Matching of campaigns and ad groups to the products they promote."""
