WITH items AS (
    SELECT DISTINCT session_id, upper(trim(sku)) AS sku
    FROM member_events
    WHERE event_type = 'Added To Cart' AND session_id IS NOT NULL AND trim(sku) <> ''
),
totals AS (SELECT sku, count(*) AS n FROM items GROUP BY sku),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
    FROM items a JOIN items b ON a.session_id = b.session_id AND a.sku < b.sku
    GROUP BY ALL
)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets::DOUBLE * (SELECT count(DISTINCT session_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN totals a ON a.sku = sku_a JOIN totals b ON b.sku = sku_b
