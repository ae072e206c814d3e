"""Column expressions for projections, geometry, tile arithmetic and text parsing, and their SQL equivalents."""
