"""DataFrame -> DataFrame operators of the medallion lake and the strict validator."""
