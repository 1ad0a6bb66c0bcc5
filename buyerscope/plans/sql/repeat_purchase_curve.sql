-- uses: purchases
WITH visits AS (
    SELECT customer_unique_id, list_sort(list(DISTINCT order_purchase_timestamp::DATE)) AS bought
    FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL),
waits AS (
    SELECT (coalesce(bought[2], max(bought[-1]) OVER ()) - bought[1])::INT AS days,
        len(bought) > 1 AS came_back
    FROM visits),
steps AS (
    SELECT step.days, count(*) AS waiting,
        count(*) FILTER (came_back AND waits.days = step.days) AS returned
    FROM (SELECT DISTINCT days FROM waits) AS step JOIN waits ON waits.days >= step.days
    GROUP BY step.days)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS returned_share FROM steps
