"""DataFrame operators: landing, staging, marts, quality checks and reports."""
