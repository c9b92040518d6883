SELECT row_number() OVER (ORDER BY min(issued)) AS patron_key, patron_id
FROM loans_in_issue_order
GROUP BY patron_id
