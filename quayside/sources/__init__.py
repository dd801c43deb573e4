"""Database connectors for reading and writing tables."""
