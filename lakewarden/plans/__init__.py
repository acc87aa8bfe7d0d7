"""Dataset and report definitions, expressed as DataFrame transformations.

These functions are independent of storage paths. Arguments named after an entity hold its cleaned
rows; `raw` holds the unparsed strings as they were ingested.
"""
