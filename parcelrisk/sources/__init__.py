"""Readers and writers: raw tables, scoring requests, model bundles and reports."""
