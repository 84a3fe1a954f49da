"""Runnable jobs and command-line entry points."""
