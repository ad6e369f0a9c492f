"""Batch jobs that write the lake, the warehouse, the user master and the launch export."""
