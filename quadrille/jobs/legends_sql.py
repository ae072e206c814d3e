"""DuckDB reference queries for the exact legend jobs."""

from quadrille.jobs.inputs_sql import GRID_CELLS, breaks, halving, pyramid, sums

FINE_LEVELS = pyramid(GRID_CELLS, halving(14, 6), sums("pop", "rev", "jobs"))

QUANTILE_BREAKS = f"SELECT z, variable, quantile, value FROM ({breaks(FINE_LEVELS, ['pop', 'rev', 'jobs'], 6)})"

QUANTILE_CLASSES = f"""
    SELECT z, i, j, pop, (ntile(5) OVER (PARTITION BY z ORDER BY pop NULLS LAST, i, j))::INTEGER AS quantile
    FROM ({FINE_LEVELS})
"""
