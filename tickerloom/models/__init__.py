"""Statistical models over the store: forecasting, clustering, factors, similarity search and anomaly detection."""
