"""Readers for source tables and atomic writers for results."""
