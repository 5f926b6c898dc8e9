"""The jobs of the library: the tournament lakehouse, the sales star, the flat sales sheet and the load log."""
