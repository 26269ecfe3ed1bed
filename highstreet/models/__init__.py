"""Models trained on reviews, listings and check-ins, each evaluated on held-out data."""
