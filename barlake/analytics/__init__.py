"""Market analytics beyond the gold views. `bars` are always valid, with one row per ticker and date."""
