-- uses: csv_records
SELECT f[1] AS customer_id, f[2] AS name, f[3] AS email, f[4] AS city, f[5] AS state, f[6] AS country,
       f[7] AS signup_date, f[8] AS segment
FROM csv_records
WHERE feed = 'customers' AND reason IS NULL
