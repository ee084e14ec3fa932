-- Monthly counts with one column per year.
SELECT month,
       count(*) FILTER (WHERE year = 2023) AS d2023,
       count(*) FILTER (WHERE year = 2024) AS d2024,
       count(*) FILTER (WHERE year = 2025) AS d2025
FROM {clean} c WHERE year IN (2023, 2024, 2025) GROUP BY month ORDER BY month
