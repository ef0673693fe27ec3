-- Category links of offer-feed sources without the exact names 'Новинки' (new) and 'Распродажа' (sale).
SELECT l.link_id, l.run_id, l.anchor, l.href
FROM links l JOIN sources s ON s.source = l.source
WHERE s.layout = 'offer_feed' AND l.role = 'category' AND l.href <> ''
  AND (l.anchor IS NULL OR l.anchor NOT IN ('Новинки', 'Распродажа'))
