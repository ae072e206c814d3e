"""Readers for grid tables, census files, outlines and stored tiles, and the dense grid generator."""
