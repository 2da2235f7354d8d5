"""Panels for the operations dashboard."""
