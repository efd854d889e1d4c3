"""DataFrame transformations for statistics, joins and tree traversal."""
