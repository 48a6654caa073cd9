-- uses: links
WITH RECURSIVE labels(token, component) USING KEY (token) AS (
    SELECT DISTINCT token, token FROM links
    UNION ALL
    SELECT links.neighbour, min(labels.component)
    FROM labels
    JOIN links ON links.token = labels.token
    JOIN recurring.labels known ON known.token = links.neighbour
    WHERE labels.component < known.component
    GROUP BY links.neighbour
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
