-- One row for each loan and each day at whose end it was out.
SELECT loan_id, book_id, due_date,
       loan_date + unnest(range(least(return_date, DATE '2025-10-21') - loan_date))::INT AS day
FROM loans_to_date
