"""DataFrame transformations. They take no paths, though a few materialize intermediate results in scratch space."""
