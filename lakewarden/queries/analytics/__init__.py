"""Business analyses, approximate aggregates and ML models built on the cleaned tables."""
