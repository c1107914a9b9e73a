-- Landed readership rows whose (batch_id, source_file) is logged in prod.
SELECT contributor_provided_id, wire_number, class_number, customer_number, customer_name, firm_number, uuid, user_name, business_email, customer_country, customer_state, customer_city, transaction_id, primary_supplied_tickers, authors, title, post_date, transaction_date, last_updated_datetime, batch_id, source_file, source_line FROM read_events_raw r
WHERE EXISTS (SELECT 1 FROM file_ledger l WHERE l.env = 'prod' AND l.batch_id = r.batch_id AND l.file_name = r.source_file)
