"""Reading raw inputs and storing tables."""
