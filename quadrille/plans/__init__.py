"""Multi-step pipelines that read, transform and write data: exports, refreshes and merges."""
