"""Folders, file formats and the tables stored in them."""
