"""Readers for the input tables and parsers for the pages, text and logs they contain."""
