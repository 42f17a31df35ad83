"""Table readers, feed parsing, the per-station endpoint and versioned tables."""
