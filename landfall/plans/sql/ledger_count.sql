-- Ledger rows per file name and environment.
SELECT file_name, env, count(*) AS n FROM file_ledger GROUP BY file_name, env
