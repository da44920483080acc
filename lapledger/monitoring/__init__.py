"""Monitoring reports for the sync: quota usage, failures, payloads and table health."""
