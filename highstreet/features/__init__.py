"""Per-business and per-user features used by the reports and analyses."""
