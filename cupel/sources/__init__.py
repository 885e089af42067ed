"""I/O for CSV deliveries, stored tables and scratch space."""
