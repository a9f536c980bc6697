"""Reading the raw sources and storing the layered tables."""
