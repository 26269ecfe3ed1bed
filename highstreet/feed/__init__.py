"""Loading, validating and merging the raw JSON lines of daily deliveries."""
