"""Readers for accounting data and CSV exports, and atomic table writers."""
