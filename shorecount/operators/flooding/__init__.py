"""Operators for land and population exposure to sea level rise."""
