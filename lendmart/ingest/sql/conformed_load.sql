WITH judged_books AS (
    SELECT book_id,
           CASE WHEN book_id || title || author || total_copies IS NULL THEN 'missing_value'
                WHEN row_no > min(row_no) OVER (PARTITION BY book_id) THEN 'repeated_key'
                WHEN isbn IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY isbn)
                    THEN 'repeated_unique'
                ELSE 'loaded' END AS outcome
    FROM landed_books
),
judged_patrons AS (
    SELECT patron_id,
           CASE WHEN patron_id || name || valid_date(membership_date) IS NULL THEN 'missing_value'
                WHEN row_no > min(row_no) OVER (PARTITION BY patron_id) THEN 'repeated_key'
                WHEN email IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY email)
                    THEN 'repeated_unique'
                ELSE 'loaded' END AS outcome
    FROM landed_patrons
),
judged_loans AS (
    SELECT CASE WHEN loan_id || book_id || patron_id || status
                    || valid_timestamp(loan_timestamp) || valid_date(due_date) IS NULL
                    THEN 'missing_value'
                WHEN row_no > min(row_no) OVER (PARTITION BY loan_id) THEN 'repeated_key'
                WHEN book_id IN (SELECT book_id FROM judged_books WHERE outcome = 'loaded')
                    AND patron_id IN (SELECT patron_id FROM judged_patrons WHERE outcome = 'loaded')
                    THEN 'loaded'
                ELSE 'missing_parent' END AS outcome
    FROM landed_loans
)
SELECT 'books' AS table_name, outcome, count(*) AS row_count FROM judged_books GROUP BY outcome
UNION ALL SELECT 'patrons', outcome, count(*) FROM judged_patrons GROUP BY outcome
UNION ALL SELECT 'loans', outcome, count(*) FROM judged_loans GROUP BY outcome
