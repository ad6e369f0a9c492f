"""Source definitions and their parsing rules."""
