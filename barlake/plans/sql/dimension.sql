SELECT * EXCLUDE (update_id) FROM updated_companies
