"""Readers: CSV dialects, document collections, HTTP responses, landed files and archives."""
