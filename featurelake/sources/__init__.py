"""Readers for the landed tables, images and the message topic."""
