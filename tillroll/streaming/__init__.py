"""Structured Streaming loads and monitors over landing folders."""
