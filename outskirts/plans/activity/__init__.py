"""Jobs for the page hits recorded in the course site's database."""
