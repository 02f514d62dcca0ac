"""DataFrame transformations for the steps of a load. They do not modify any table."""
