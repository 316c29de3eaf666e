"""DataFrame transformations that make up the distribution pipeline."""
