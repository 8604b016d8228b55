"""Statistical models over the fact tables."""
