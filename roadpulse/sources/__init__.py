"""Sources: stored tables and landed poll documents."""
