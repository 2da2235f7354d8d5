"""Test suite for the library. Run it with ``python -m pytest tests``."""
