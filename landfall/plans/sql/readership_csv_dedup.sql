-- Latest-loaded copy of each readership event by raw key text, dates parsed.
SELECT contributor_provided_id, wire_number, class_number, customer_number, customer_name, firm_number, uuid, user_name, business_email, customer_country, customer_state, customer_city, transaction_id, primary_supplied_tickers, authors, title, CASE
        WHEN regexp_full_match(trim(post_date), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
            THEN try_strptime(replace(regexp_replace(trim(post_date), 'Z$', ''), 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(trim(post_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(post_date), '%Y-%m-%d')
        WHEN regexp_full_match(trim(post_date), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(post_date), '%m/%d/%Y')
        WHEN regexp_full_match(trim(post_date), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trim(post_date), '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(trim(post_date), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(post_date), '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match(trim(post_date), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(post_date), '%d-%b-%Y')
        WHEN regexp_full_match(trim(post_date), '\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(post_date), '%d-%b-%Y %H:%M')
        WHEN regexp_full_match(trim(post_date), '\d{1,12}') THEN make_timestamp(CAST(trim(post_date) AS BIGINT) * 1000000)
    END AS post_date, CASE
        WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
            THEN try_strptime(replace(regexp_replace(trim(transaction_date), 'Z$', ''), 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(transaction_date), '%Y-%m-%d')
        WHEN regexp_full_match(trim(transaction_date), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(transaction_date), '%m/%d/%Y')
        WHEN regexp_full_match(trim(transaction_date), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trim(transaction_date), '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(trim(transaction_date), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(transaction_date), '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match(trim(transaction_date), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(transaction_date), '%d-%b-%Y')
        WHEN regexp_full_match(trim(transaction_date), '\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(transaction_date), '%d-%b-%Y %H:%M')
        WHEN regexp_full_match(trim(transaction_date), '\d{1,12}') THEN make_timestamp(CAST(trim(transaction_date) AS BIGINT) * 1000000)
    END AS transaction_date, last_updated_datetime FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id, uuid, contributor_provided_id, transaction_date
        ORDER BY last_updated_datetime DESC, source_file DESC, source_line ASC, batch_id DESC) AS rn
    FROM read_events_raw
) WHERE rn = 1
