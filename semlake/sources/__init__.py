"""Inputs: table folders, definition envelopes, service responses, pages, files."""
