"""Batch jobs that read stored data, transform it and write the result. All are safe to rerun."""
