WITH demand AS (
    SELECT book_id, count(loan_id) AS total_loans
    FROM books LEFT JOIN loans USING (book_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER by_demand AS demand_rank,
           sum(total_loans) OVER by_demand AS so_far, sum(total_loans) OVER () AS all_loans
    FROM demand
    WINDOW by_demand AS (ORDER BY total_loans DESC, book_id)
)
SELECT book_id, total_loans, demand_rank,
       if(all_loans = 0, 0, so_far / all_loans) AS cumulative_share,
       CASE WHEN total_loans = 0 THEN 'unused'
            WHEN 100 * (so_far - total_loans) < 80 * all_loans THEN 'A'
            WHEN 100 * (so_far - total_loans) < 95 * all_loans THEN 'B'
            ELSE 'C' END AS demand_class
FROM ranked
