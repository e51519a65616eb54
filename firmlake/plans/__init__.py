"""The registry bundle and the named jobs that run over it."""
