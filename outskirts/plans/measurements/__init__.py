"""Jobs for continuous measurements from daily drink stand reports."""
