"""DataFrame transformations over facts and rules."""
