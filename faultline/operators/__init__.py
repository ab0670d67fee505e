"""DataFrame -> DataFrame operators; none collects row-level data."""
