"""Data quality checks for the membership sheet and the supplier log."""
