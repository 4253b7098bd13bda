"""DataFrame -> DataFrame jobs over the raw tables."""
