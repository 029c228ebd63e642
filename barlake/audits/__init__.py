"""Data quality reports on invalid, missing, late and anomalous records."""
