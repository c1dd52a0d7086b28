"""Operators that turn web pages and documents into training data for language models.

The subpackage builds on the library's general operators; nothing else in the library depends on it.
"""
