"""Plans for analyzing web server access logs."""
