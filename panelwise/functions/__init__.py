"""Signal vocabulary: scalar, cross-sectional, time-series, factors and user functions."""
