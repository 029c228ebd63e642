SELECT * EXCLUDE (status) FROM newly_fetched
