"""The release workflow's tasks, and reports over its tables."""
