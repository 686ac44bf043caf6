"""Readers and writers for petition board tables, CSV files and job output directories."""
