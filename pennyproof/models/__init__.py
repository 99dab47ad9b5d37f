"""The five staging views and six mart tables that turn the raw feeds into a star schema."""
