"""Readers for raw inputs, and storage for the tables and files that jobs write."""
