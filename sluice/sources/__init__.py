"""Readers and writers: CSV files, landed JSON API responses and message topics."""
