"""Jobs for daily user activity, computed from the page view log or any event table."""
