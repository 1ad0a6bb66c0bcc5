-- Each value is the fraction n / d of whole numbers.
-- uses: clean_order_facts
WITH fractions AS (
    SELECT count(DISTINCT order_id) * (100 * sum(price))::HUGEINT AS n, 100 * count(*) AS d
    FROM clean_order_facts GROUP BY customer_id),
ranged AS (
    SELECT *, arg_min({n: n, d: d}, n / d) OVER () AS lo, arg_max({n: n, d: d}, n / d) OVER () AS hi
    FROM fractions),
counts AS (
    SELECT least(50 * (n * lo.d - lo.n * d) * hi.d // greatest(d * (hi.n * lo.d - lo.n * hi.d), 1),
        49)
        AS bin_no, count(*) AS customers
    FROM ranged GROUP BY ALL),
grid AS (
    SELECT unnest(range(50))::INT AS bin_no, min(n / d) AS low, (max(n / d) - low) / 50 AS step
    FROM fractions HAVING count(*) > 0)
SELECT grid.bin_no, low + bin_no * step AS bin_from, low + (bin_no + 1) * step AS bin_to,
    coalesce(customers, 0) AS customers
FROM grid LEFT JOIN counts USING (bin_no)
