-- uses: links, settings
WITH RECURSIVE routes(token, hops, next_token, next_contract) USING KEY (token) AS (
    SELECT weth, 0, NULL::VARCHAR, NULL::VARCHAR FROM settings
    UNION ALL
    SELECT neighbour, hops + 1, links.token, contract
    FROM routes JOIN links ON links.token = routes.token
    WHERE neighbour NOT IN (SELECT token FROM recurring.routes)
    QUALIFY row_number() OVER (PARTITION BY neighbour ORDER BY links.token, contract) = 1
)
FROM (SELECT DISTINCT token FROM links) LEFT JOIN routes USING (token)
