-- Credit and debit columns of signed ledger amounts.
SELECT transaction_id, CASE WHEN amount > 0 THEN amount ELSE 0.0 END AS credit_amount, CASE WHEN amount < 0 THEN -amount ELSE 0.0 END AS debit_amount FROM ledger_entries
