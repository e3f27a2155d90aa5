"""DataFrame -> DataFrame steps of the load and maintenance jobs."""
