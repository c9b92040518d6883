SELECT book_id, count(*) AS approx_loans, (sum(count(*)) OVER ())::BIGINT AS all_loans
FROM loans
GROUP BY book_id
QUALIFY 1000 * approx_loans >= all_loans
