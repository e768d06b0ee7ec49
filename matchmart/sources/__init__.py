"""Readers for landed pages, raw tables and the paged API."""
