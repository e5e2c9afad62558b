"""Launch-market analytics on Spark: from paginated JSON to audited tables, metrics and models."""

__version__ = "0.1.0"
