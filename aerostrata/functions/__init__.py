"""Column expressions for time, measures, JSON documents, CSV fields and geospatial calculations."""
