"""DataFrame transformations that do not read the system clock or a data store."""
