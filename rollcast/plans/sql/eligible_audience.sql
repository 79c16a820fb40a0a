-- Users whitelisted since 2023-01-01 without a QR tag, with the date their events count from.
SELECT user_id, min(whitelisted_date) AS counts_from FROM loans
WHERE user_id IS NOT NULL AND whitelisted_date >= DATE '2023-01-01'
  AND user_id NOT IN (SELECT user_id FROM loans WHERE lower(user_tags) LIKE '%qr%' AND user_id IS NOT NULL)
GROUP BY user_id
