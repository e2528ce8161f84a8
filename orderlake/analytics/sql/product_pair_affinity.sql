WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_members
),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, pair_baskets / baskets_a AS confidence_ab, pair_baskets / baskets_b AS confidence_ba,
       pair_baskets * (SELECT count(DISTINCT basket) FROM basket_members) / (baskets_a * baskets_b)
           AS lift
FROM pairs
