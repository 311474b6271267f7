"""DataFrame operators, one module per family of drill analytics."""
