"""DataFrame-to-DataFrame transformations, independent of input and report locations."""
