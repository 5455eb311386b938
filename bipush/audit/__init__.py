"""Audit reports over request logs, such as a journal's, and recovery of failed batches."""
