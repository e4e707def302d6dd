"""Keeping cleaned tables current as points and export lines arrive."""
