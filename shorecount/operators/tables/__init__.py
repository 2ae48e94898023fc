"""Reshaping, joins and statistics that are robust to data skew."""
