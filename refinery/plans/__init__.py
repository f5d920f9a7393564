"""Dataset jobs and the audit store that records their runs."""
