"""Density-based outlier detectors: rows with few nearby neighbours are outliers."""
