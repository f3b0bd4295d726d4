"""File I/O for input tables, CSV, and scratch space in the cluster's shared directory."""
