"""Full and incremental builds of the processed, curated and reporting layers."""
