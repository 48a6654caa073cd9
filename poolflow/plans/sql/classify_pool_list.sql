-- uses: classified, requests
FROM classified SEMI JOIN requests USING (pool_address)
