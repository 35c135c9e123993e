"""DataFrame operators: cleaning, hub selection, reports, weather, quality, models."""
