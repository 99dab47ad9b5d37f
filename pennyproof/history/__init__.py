"""Time travel queries over the account history."""
