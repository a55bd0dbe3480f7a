"""Jobs for the property register and property sales."""
