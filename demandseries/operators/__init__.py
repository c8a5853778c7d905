"""DataFrame operators of the forecast pipeline, one module per concern."""
