-- Each distinct landed transaction-date text with its timestamp in any accepted form, else NULL.
SELECT raw, CASE
        WHEN regexp_full_match(trim(raw), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)')
            THEN try_strptime(regexp_replace(replace(regexp_replace(trim(raw), 'Z$', ''), 'T', ' '), '(\.\d{6})\d+$', '\1'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(trim(raw), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(raw), '%Y-%m-%d')
        WHEN regexp_full_match(trim(raw), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(raw), '%m/%d/%Y')
        WHEN regexp_full_match(trim(raw), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trim(raw), '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(trim(raw), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(raw), '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match(trim(raw), '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(trim(raw), '%d-%b-%Y')
        WHEN regexp_full_match(trim(raw), '\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(raw), '%d-%b-%Y %H:%M')
        WHEN regexp_full_match(trim(raw), '\d+') THEN make_timestamp(CAST(trim(raw) AS BIGINT) * 1000000)
    END AS parsed
FROM (SELECT DISTINCT transaction_date AS raw FROM read_events_raw)
