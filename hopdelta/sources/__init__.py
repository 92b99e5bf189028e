"""Readers and writers for traceroute records and link reports."""
