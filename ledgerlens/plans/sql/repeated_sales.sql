-- uses: conformed_sales
SELECT * EXCLUDE (received_at), count(*) AS n_copies, count(DISTINCT received_at) AS n_deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM conformed_sales GROUP BY ALL HAVING n_copies > 1
