"""Runnable jobs: one function per query, plus the write-side jobs that publish reports."""
