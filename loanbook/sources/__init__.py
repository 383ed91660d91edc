"""Readers for the loan tables and delivered export files."""
