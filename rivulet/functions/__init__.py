"""Column-level helpers (parsing, text) and wrappers for user-supplied Python functions."""
