"""Incremental, restartable loading of extract files as they land."""
