"""Column expressions shared by the jobs: money, text, dates and request fields."""
