"""Historical, current and projected housing and population by block group."""
