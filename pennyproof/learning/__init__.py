"""Statistical models for settlement failures and payment anomalies."""
