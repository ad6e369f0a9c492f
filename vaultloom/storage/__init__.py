"""File-based tables that support safe overwrites, appends and upserts."""
