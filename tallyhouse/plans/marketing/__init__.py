"""Web, advertising and e-mail analytics."""
