"""Readers and writers: document collections as JSON, one-file exports, delimited file trees
and whole-file JSON arrays."""
