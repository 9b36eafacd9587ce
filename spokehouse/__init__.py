"""A PySpark bike-share warehouse that builds enriched tables from dirty files and daily feeds."""

__version__ = "0.2.0"
