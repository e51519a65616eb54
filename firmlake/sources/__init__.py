"""Readers and writers: raw extract files, the stored registry, downloaded archives."""
