-- One row per statement transaction.
WITH acc AS (SELECT statement_id, user_id, CASE WHEN json_type(data, '$.account') = 'ARRAY' THEN json_extract(data, '$.account') ELSE json_array(json_extract(data, '$.account')) END AS accs FROM bank_statements WHERE json_valid(data) AND json_extract(data, '$.account') IS NOT NULL),
a AS (SELECT statement_id, user_id, unnest(range(1, CAST(json_array_length(accs) AS BIGINT) + 1)) AS account_pos, accs FROM acc),
a2 AS (SELECT statement_id, user_id, account_pos, json_extract(accs, '$[' || (account_pos - 1) || '].transactions.transaction') AS txs FROM a),
t AS (SELECT statement_id, user_id, account_pos, unnest(range(1, CAST(coalesce(json_array_length(txs), 0) AS BIGINT) + 1)) AS txn_pos, txs FROM a2),
tx AS (SELECT statement_id, user_id, CAST(account_pos AS INTEGER) AS account_pos, CAST(txn_pos AS INTEGER) AS txn_pos,
   TRY_CAST(json_extract_string(txs, '$[' || (txn_pos - 1) || '].amount') AS DOUBLE) AS amount,
   TRY_CAST(json_extract_string(txs, '$[' || (txn_pos - 1) || '].currentBalance') AS DOUBLE) AS current_balance,
   json_extract_string(txs, '$[' || (txn_pos - 1) || '].mode') AS mode,
   json_extract_string(txs, '$[' || (txn_pos - 1) || '].type') AS txn_type,
   CAST(timezone('UTC', TRY_CAST(json_extract_string(txs, '$[' || (txn_pos - 1) || '].transactionTimestamp') AS TIMESTAMPTZ)) AS TIMESTAMP) AS txn_time FROM t)
SELECT * FROM tx
