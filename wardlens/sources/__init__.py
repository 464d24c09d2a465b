"""I/O for reading source tables, publishing results and materializing intermediate tables."""
