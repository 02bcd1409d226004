-- Every customer against every product, with the best share over the products that they hold.
WITH held AS (
    SELECT DISTINCT customer_id, product_id FROM insurance_policy WHERE product_id IN (SELECT product_id FROM insurance_product)
),
holders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
    FROM held x JOIN held y USING (customer_id) WHERE x.product_id <> y.product_id GROUP BY 1, 2
),
scores AS (
    SELECT h.customer_id, p.b AS product_id, max(p.n::DOUBLE / o.n) AS score
    FROM held h JOIN pairs p ON p.a = h.product_id JOIN holders o ON o.product_id = h.product_id
    WHERE NOT EXISTS (SELECT 1 FROM held k WHERE k.customer_id = h.customer_id AND k.product_id = p.b)
    GROUP BY 1, 2
)
SELECT customer_id, recommendation_rank::INTEGER AS recommendation_rank, product_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS recommendation_rank FROM scores)
WHERE recommendation_rank <= 3
