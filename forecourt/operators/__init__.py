"""DataFrame transformations and model fitting. Operators do not publish tables."""
