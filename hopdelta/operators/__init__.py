"""DataFrame operators of the link-delay analysis."""
