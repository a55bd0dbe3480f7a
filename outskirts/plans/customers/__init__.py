"""Jobs for the annual spend of wholesale customers."""
