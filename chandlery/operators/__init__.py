"""DataFrame transformations: candle models and general-purpose table utilities."""
