"""Readers and writers: raw tables with declared schemas, CSV and JSON files, word vectors, images."""
