"""Readers and writers: raw tables, landed payloads, web pages, snapshots."""
