"""Storage for job outputs: the warehouse and bucketed copies of its tables."""
