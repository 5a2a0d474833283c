"""Read stored tables and parse vendor downloads and extracts into typed bars."""
