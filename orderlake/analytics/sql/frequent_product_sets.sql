WITH RECURSIVE total AS (
    SELECT count(DISTINCT basket) AS baskets, greatest(5, (baskets + 999) // 1000) AS needed
    FROM basket_members
),
holdings AS (
    (SELECT basket, [product] AS chosen FROM basket_members
     QUALIFY count(*) OVER (PARTITION BY product) >= (SELECT needed FROM total))
    UNION ALL
    (SELECT basket, list_append(chosen, product)
     FROM holdings JOIN basket_members USING (basket)
     WHERE product > chosen[-1]
     QUALIFY count(*) OVER (PARTITION BY chosen, product) >= (SELECT needed FROM total))
)
SELECT array_to_string([replace(replace(p, '\', '\\'), ',', '\,') FOR p IN chosen], ',') AS products,
       len(chosen)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (SELECT baskets FROM total) AS support
FROM holdings
GROUP BY chosen
