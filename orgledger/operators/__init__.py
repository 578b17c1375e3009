"""DataFrame operators: page extraction, store maintenance, registry and key-list jobs."""
