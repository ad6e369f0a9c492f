"""Data-quality checks within and between the layers."""
