"""DataFrame transformations for the collection and load steps."""
