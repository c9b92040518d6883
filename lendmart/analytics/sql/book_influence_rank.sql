WITH RECURSIVE steps AS (
    SELECT book_id AS source,
           lead(book_id) OVER (PARTITION BY patron_id ORDER BY loan_timestamp, loan_id) AS target
    FROM typed_loans
    WHERE loan_date IS NOT NULL
),
links AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps
    WHERE source <> target
    GROUP BY source, target
),
scores AS (
    SELECT 0 AS iteration, source AS book_id, 1 / count(*) OVER () AS score, count(*) OVER () AS n
    FROM (SELECT DISTINCT source FROM steps)
    UNION ALL
    SELECT iteration + 1, book_id,
           0.15 / n + 0.85 * (
               coalesce(inflow, 0)
               + sum(if(book_id IN (SELECT source FROM links), 0, score)) OVER () / n
           ),
           n
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow
        FROM scores JOIN links ON source = book_id
        GROUP BY target
    ) ON target = book_id
    WHERE iteration < 10
)
SELECT book_id, score FROM scores WHERE iteration = 10
