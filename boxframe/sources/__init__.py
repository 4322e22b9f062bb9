"""Readers and parsers for tables, folders, label files, COCO documents and images."""
