"""Time-series, cross-sectional, risk, structural and sketch-based analyses beyond the standard reports."""
