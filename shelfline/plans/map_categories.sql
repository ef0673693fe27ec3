-- Category links of price-list sources renamed through category_mapping, first letter upper, rest lower.
WITH l AS (
    SELECT l.link_id, l.source, l.anchor, coalesce(l.anchor, '') AS name
    FROM links l JOIN sources s ON s.source = l.source
    WHERE s.layout = 'price_table' AND l.role = 'category' AND l.href <> ''
), m AS (
    SELECT DISTINCT source, name, mapped_name FROM category_mapping
), named AS (
    SELECT l.link_id, l.anchor, coalesce(m.mapped_name, l.name) AS name
    FROM l LEFT JOIN m ON m.source = l.source AND m.name = l.name
)
SELECT link_id, anchor, upper(substr(name, 1, 1)) || lower(substr(name, 2)) AS category
FROM named
