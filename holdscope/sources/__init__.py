"""Readers and writers: raw input tables, landed feed files, history files, pages and CSV exports."""
