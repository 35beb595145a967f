WITH settled AS (
    SELECT CAST(received_at AS DATE) - order_date AS lag
    FROM purchase_rows
    WHERE order_date <= DATE '2025-09-30' - 60
), open_days AS (
    SELECT age, DATE '2025-09-30' - CAST(age AS INTEGER) AS date,
           CAST(sum(if(received_at < '2025-10-01', paid, 0)) AS DECIMAL(28, 2)) AS known_revenue,
           CAST(coalesce(sum(paid), 0) AS DECIMAL(28, 2)) AS final_revenue
    FROM range(60) ages (age)
    LEFT JOIN purchase_rows ON DATE '2025-09-30' - order_date = age
    GROUP BY age
)
SELECT date, known_revenue, completeness,
       known_revenue / coalesce(nullif(completeness, 0), 1) AS estimated_revenue, final_revenue
FROM (SELECT *, (SELECT avg(if(lag <= age, 1, 0)) FROM settled) AS completeness FROM open_days)
