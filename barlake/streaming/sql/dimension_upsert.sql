SELECT ticker, company_name, sector, industry, currency, update_id AS last_update_id FROM updated_companies
