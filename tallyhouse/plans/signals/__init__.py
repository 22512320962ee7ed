"""External demand signals: locations, weather and search interest."""
