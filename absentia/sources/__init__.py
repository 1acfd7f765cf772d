"""Readers and writers: raw tables, CSV, JSON request payloads, written outputs."""
