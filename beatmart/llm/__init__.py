"""Convert web pages and raw documents into clean, deduplicated, packed training data."""
