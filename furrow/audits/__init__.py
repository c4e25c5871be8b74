"""Data quality audits: values lost in cleaning, join fan-out and coverage, and column profiles."""
