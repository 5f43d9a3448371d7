"""Column expressions shared by the jobs: feed field parsing and vector arithmetic."""
