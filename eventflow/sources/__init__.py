"""Sources: stored tables, line files, topic records and polled files."""
