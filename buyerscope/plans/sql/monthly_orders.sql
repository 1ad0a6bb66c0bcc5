-- uses: timed_facts
SELECT month_start, year(month_start)::INT AS order_year, month(month_start)::INT AS order_month,
    count(*) AS fact_rows
FROM timed_facts GROUP BY ALL
