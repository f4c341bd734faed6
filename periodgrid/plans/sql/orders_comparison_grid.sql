WITH daily AS (
    SELECT
        CAST(o_orderdate AS DATE) AS date, n_name, p_type,
        sum(l_quantity) FILTER (NOT isnan(l_quantity)) AS quantity,
        sum(l_extendedprice) FILTER (NOT isnan(l_extendedprice)) AS revenue
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    JOIN part ON p_partkey = l_partkey
    GROUP BY ALL
), members AS (
    SELECT n_name, unnest((SELECT list_distinct(list(p_type)) FROM part)) AS p_type
    FROM (SELECT DISTINCT n_name FROM nation)
), cells AS (
    SELECT DATE '1997-01-01' + CAST(unnest(range(365)) AS INTEGER) AS date, * FROM members
)
SELECT
    c.*,
    coalesce(a.quantity, 0) AS quantity, coalesce(a.revenue, 0) AS revenue,
    coalesce(p.quantity, 0) AS quantity_prior, coalesce(p.revenue, 0) AS revenue_prior
FROM cells c
LEFT JOIN daily a USING (date, n_name, p_type)
LEFT JOIN daily p ON p.date = c.date - INTERVAL 1 YEAR AND p.n_name = c.n_name AND p.p_type = c.p_type
