"""DataFrame transformations used by the signal service."""
