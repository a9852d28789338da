"""DataFrame transformations and reports."""
