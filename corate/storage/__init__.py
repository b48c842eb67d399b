"""Storage for results: scratch space, atomically published directories and versioned tables."""
