WITH RECURSIVE links AS (
    SELECT DISTINCT a.dest_product AS here, b.dest_product AS there FROM routes a JOIN routes b USING (freight_product)
), reach AS (
    SELECT here, there FROM links
    UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT route, min(route) OVER linked AS group_route, count(*) OVER linked AS group_routes,
    count(DISTINCT dest_product) OVER linked AS dest_products,
        count(DISTINCT freight_product) OVER linked AS freight_products
FROM routes JOIN (SELECT here AS dest_product, min(there) AS leader FROM reach GROUP BY here) USING (dest_product)
WINDOW linked AS (PARTITION BY leader)
