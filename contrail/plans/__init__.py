"""Multi-step plans that chain several jobs over shared intermediate tables."""
