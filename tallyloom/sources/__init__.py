"""Readers, writers and stores. Nothing in this package deletes a file."""
