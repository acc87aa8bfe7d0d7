"""A governed, layered data lake for e-commerce data, built on PySpark.

Dated CSV loads flow through the raw, processed, curated and reporting layers. Records are cast,
validated, deduplicated and masked, and column-level grants control what each role can read.
"""
