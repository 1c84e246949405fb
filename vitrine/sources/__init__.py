"""Readers and writers: raw feeds, logged API pages, live paged APIs and the lake."""
