"""Jobs: read the input tables folder, run operators, write and return results."""
