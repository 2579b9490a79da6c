"""Column-level functions: XML rendering, wire cleaning, charset handling."""
