"""Reading the landed raw tables and writing curated tables."""
