-- Every mandate row twice (an overwrite, then an append).
SELECT mandate_id, loan_id, mode, status FROM mandates UNION ALL SELECT mandate_id, loan_id, mode, status FROM mandates
